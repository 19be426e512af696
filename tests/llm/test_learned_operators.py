"""Quality, toxicity, language, surrogates and near duplicates on made-up rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from tapewatch.llm import language, near_duplicates, pii, quality, toxicity

WORDS = {"aa": "sun moon river stone cloud field water light".split(), "bb": "zonne maan rivier steen wolk veld zeewater licht".split()}


def prose(rng, lang="aa", n=60):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "."]) for _ in range(n))


def test_rule_counts_match_their_definitions():
    rng = random.Random(1)
    texts = [None, "", " \n ", "a b c d e a b c d e", "x y é\u0085z # $", "l\nl\n \n\nl m\nl", *(" ".join(rng.choice("abc") for _ in range(n)) for n in (3, 5, 40, 200))]
    for text, row in zip(texts, quality.count_statistics(texts), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert row[:5].tolist() == [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w), len(lines) - len(set(lines)), len(twice)]


def test_quality_keeps_prose_and_rejects_noise(spark):
    rng = random.Random(2)
    good = [prose(rng, n=rng.randint(40, 120)) for _ in range(150)]
    bad = [" ".join(word + rng.choice(["###", "$$$"]) for word in prose(rng).split()) for _ in range(40)]
    rows = [(i, text, True) for i, text in enumerate(good + bad)] + [(500, None, True), (501, "", True), (0, good[0], True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 190, 2)] + [(1, None)], "doc_id long, quality int")
    kept = [row.doc_id for row in quality.keep_good(docs, labels).collect()]
    assert len([i for i in kept if i < 150]) >= 145 and not [i for i in kept if i >= 150] and kept.count(0) == 2
    alone = quality.judge_documents(docs, labels.where("false"))
    assert all(row.kept != row.base_failed for row in alone.collect())
    assert quality.judge_documents(docs.where("false"), labels).count() == 0


def test_forest_rejects_held_out_noise_that_passes_the_base_rules():
    rng = random.Random(21)
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 300))) for _ in range(1200)]
    texts += [" ".join(word + rng.choice(marks) for word in rng.choices(words, k=100)) for marks in (["", " |"], ["%%", "$$$"]) for _ in range(60)]
    counts, good = quality.count_statistics(texts), np.arange(len(texts)) < 1200
    assert not quality.base_failed(counts).any()
    learned = np.arange(len(texts)) % 2 == 0
    forest = quality.fit_forest(counts[learned], good[learned])
    rejected = forest.path_lengths(quality.features(counts[~learned])) < forest.threshold
    assert rejected[~good[~learned]].mean() >= 0.9 and rejected[good[~learned]].mean() <= 0.02


def test_nearest_examples_are_exact():
    rng = random.Random(3)
    texts = [toxicity.word_counts(prose(rng) + " fool" * rng.randint(0, 3) + " jerkish" * rng.randint(0, 2)) for _ in range(300)]
    toxic = np.array(["fool" in text or "jerkish" in text for text in texts])
    examples = toxicity.Examples(toxicity.choose_terms(texts, toxic))
    examples.fit(texts, toxic, np.arange(300))
    keys = sorted({examples.key(text) for text in texts})
    full = np.zeros((len(keys), len(examples.idf)))
    for row, key in zip(full, keys, strict=True):
        terms, weights = examples.vector(key)
        row[terms] = weights
    for key, row in zip(keys, full, strict=True):
        places, cosines = examples.nearest(key)
        assert np.allclose(cosines, np.sort(full @ row)[::-1][: len(places)]) and examples.all[places].sum() >= min(15, examples.all.sum())


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    texts = [prose(rng) + (f" you {rng.choice(['fool', 'jerk', 'creep'])}" * 3 if i % 3 == 0 else "") for i in range(300)]
    docs = spark.createDataFrame([(i, text, 0.0) for i, text in enumerate(texts)] + [(900, None, 0.0), (901, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(5, None)], "doc_id long, toxic int")
    rows = {row.doc_id: row for row in toxicity.score_toxicity(docs, labels).collect()}
    assert all(rows[i].predicted == (i % 3 == 0) for i in range(200, 300)) and rows[900].predicted == rows[901].predicted == 0
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert {row.score for row in toxicity.score_toxicity(docs, labels.where("false")).collect()} == {0.0}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None, "aa"), (901, "123 ...", "aa"), (902, "", "bb"), (903, prose(rng, "bb"), None), (904, prose(rng, "aa", 20_000), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in language.identify_languages(docs, docs.where("doc_id % 3 = 0")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "bb", "aa"]
    assert {row.lang_pred for row in language.identify_languages(docs, docs.where("false")).collect()} == {"und"}


# Personal data made up for the test.
PERSONAL = "Mrs. Anna Berg (anna.berg7@corp.test) called +1 (275) 555-5927 from 81.2.69.160 with 4111 1111 1111 1111; Frau Berg and anna.berg7@corp.test again."


def test_surrogates_keep_kind_and_reference(spark):
    docs = spark.createDataFrame([(1, PERSONAL, "a", 0), (2, None, "a", 0), (3, "", "a", 0), (4, "nothing 1.2.3 here", "a", 0)], "doc_id long, text string, entities string, n_chars int")
    rows = {row.doc_id: row for row in pii.replace_personal_data(docs, b"key").collect()}
    new = rows[1].text
    found = [new[x.start : x.end] for x in rows[1].entities]
    assert [x.kind for x in rows[1].entities] == ["name", "email", "phone", "ip", "card", "name", "email"]
    assert not [x for x in ("Anna", "Berg", "anna.berg7", "275", "81.2.69.160", "4111") if x in new]
    assert found[1] == found[6] and found[0].split()[-1] == found[5].split()[-1] and found[0].split()[1].endswith("a")
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[2]) and pii.luhn_valid(found[4].replace(" ", ""))
    assert (rows[2].text, rows[3].text, rows[4].text) == (None, "", "nothing 1.2.3 here")
    kept = pii.with_surrogates(docs, b"key", length_col="n_chars")
    assert kept.columns == docs.columns and kept.where("doc_id = 1").first().n_chars == len(new)


# Phone numbers and names below are made up for the test.
@pytest.mark.parametrize("number", ["212-555-0147", "212.555.0147", "1-212-555-0147", "020 7946 0958", "030/1234567", "0151 12345678", "06 12 34 56 78", "07911123456", "+4915112345678", "+12125550147"])
def test_phone_numbers_of_many_forms(number):
    new, found = pii.Replacer(b"key").replace(f"Call {number}, or write.")
    assert [x[2] for x in found] == ["phone"] and number not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {number}, or write.")


def test_a_phone_number_has_one_surrogate_in_all_forms():
    replace = pii.Replacer(b"key").replace
    for forms in (("212-555-0147", "(212) 555-0147", "+1 212-555-0147", "+12125550147"), ("0151 12345678", "+4915112345678", "+49 151 12345678")):
        assert len({re.sub(r"\D", "", replace(x)[0])[-10:] for x in forms}) == 1
    for text in ("on 01-02-2024 10:30", "2024-01-02 and 01.02.2024", "version 1.20.300"):
        assert replace(text) == (text, [])


# Account numbers and addresses below are the usual published examples.
def test_account_numbers_stay_valid_and_keep_country_and_form():
    replace = pii.Replacer(b"key").replace
    for account in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "AT61 1904 3002 3457 3201"):
        new, found = replace(f"Pay to {account} BANK today")
        (start, end, kind), = found
        value = new[start:end]
        assert kind == "iban" and value != account and value[:2] == account[:2] and pii.iban_rest(value.replace(" ", "")) == 1
        assert new == f"Pay to {value} BANK today" and [c == " " for c in value] == [c == " " for c in account]
        assert replace(account.replace(" ", ""))[0] == value.replace(" ", "")
    assert replace("Pay to DE88 3704 0044 0532 XY") == ("Pay to DE88 3704 0044 0532 XY", [])


def test_ipv6_addresses_keep_their_network_and_zeros():
    replace = pii.Replacer(b"key").replace
    new, found = replace("from 2001:db8::8a2e:370:7334, 2001:0DB8:0:0:0:8A2E:370:7334 and fe80::1.")
    values = [new[a:b] for a, b, _ in found]
    assert [x[2] for x in found] == ["ipv6"] * 3 and "7334" not in new and values[0].startswith("2001:") and values[2].startswith("fe80::")
    assert pii.address_groups(values[0]) == pii.address_groups(values[1]) and pii.address_groups(values[0])[2:5] == [0, 0, 0]
    assert len({pii.surrogate("ipv6", f"fe80::{i:x}", b"key") for i in range(1, 2000)}) == 1999
    for text in ("at 10:30:15", "std::vector a::b", "::1 and ::", "12:34:56:78:9a:bc"):
        assert replace(text) == (text, [])


def test_later_mentions_of_a_name_need_no_title():
    text = "Mrs Anna Berg met Bob. Anna Berg left in Berg's car; Bergen is far."
    new, found = pii.Replacer(b"key").replace(text)
    first, last = new.split()[1:3]
    assert (first, last) != ("Anna", "Berg") and new == f"Mrs {first} {last} met Bob. {first} {last} left in {last}'s car; Bergen is far."
    assert [new[a:b] for a, b, _ in found] == [f"Mrs {first} {last}", f"{first} {last}", last]


@pytest.mark.parametrize(("kind", "values"), [("ip", [f"8.8.{a}.{b}" for a in range(20) for b in range(20)]), ("name", [f"Ms {a}{b}" for a in "BCDFGH" for b in "aeiou"]),
                                              ("ssn", [f"123-45-{i:04}" for i in range(500)]), ("email", [f"a{i}@x.test" for i in range(100)])])
def test_surrogates_are_distinct(kind, values):
    assert len({pii.surrogate(kind, value, b"key") for value in values}) == len(values)
    assert {pii.surrogate(kind, value, b"key") for value in values} != {pii.surrogate(kind, value, b"other") for value in values}


# Names and addresses below are made up for the test.
def test_surrogates_differ_from_their_values_and_from_each_other():
    names = [f"{a}{b}{c}" for a in ("Ha", "Ba", "Wa", "Pu") for b in ("", "r", "bi", "no", "dia") for c in ("", "a", "o", "n")]
    for title in ("Mr", "Dr"):
        assert not [name for name in names if pii.surrogate("name", f"{title} {name}", b"key") == f"{title} {name}"]
    given = {pii.surrogate("name", f"{title} {name}", b"key").split()[1] for name in names for title in ("Mr", "Mrs", "Dr")}
    assert len(given) == len(set(names))
    assert not [value for value in ("co@a.example", "c@a.example", "7@a.example") if pii.surrogate("email", value, b"key") == value]


def test_a_person_has_one_surrogate_whatever_the_title():
    new, _ = pii.Replacer(b"key").replace("Mrs Anna Berg met Dr Anna Berg and Prof Berg.")
    first, second, third = re.fullmatch(r"Mrs (\w+ \w+) met Dr (\w+ \w+) and Prof (\w+)\.", new).groups()
    assert first == second and first.split()[1] == third and first.split()[0].endswith("a") and "Anna" not in new


def test_long_values_are_replaced_in_linear_time():
    replace = pii.Replacer(b"key").replace
    for value in ("a" * 350 + "@mail.example", "Mr B" + "a" * 900):
        new, found = replace(f"To {value} today")
        assert len(found) == 1 and value not in new and len(new) == len(f"To {value} today")
    assert len({pii.surrogate("email", "a" * 100 + end + "@mail.example", b"key") for end in "abcdefgh"}) == 8
    started = time.monotonic()
    assert replace("@ " + "x" * 1_000_000)[1] == []
    assert time.monotonic() - started < 20


def jaccard(a, b):
    def shingles(text):
        words = near_duplicates.words_of(text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a and b else 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(2000)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(60, 150))]
        for edits in (0, 0, 1, 1, 2, 3, 6, 12):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    texts += [None, "", "...", "short one", "Short  ONE!", "short two"]
    docs = spark.createDataFrame([(i, text, 9) for i, text in enumerate(texts)], "doc_id long, text string, class_id int")
    links = {i: {j for j in range(len(texts)) if i != j and jaccard(texts[i], texts[j]) >= 0.8} for i in range(len(texts))}
    classes = {}
    for i in links:
        if i not in classes:
            todo = [i]
            while todo:
                if (at := todo.pop()) not in classes:
                    classes[at] = i
                    todo += links[at]
    rows = {row.doc_id: row for row in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {i: row.class_id for i, row in rows.items()} == classes
    assert {i: row.n_links for i, row in rows.items()} == {i: len(x) for i, x in links.items()}
    kept = near_duplicates.keep_one_of_each(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == sorted(set(classes.values()))
    assert near_duplicates.near_duplicate_classes(docs.where("false")).count() == 0


def test_a_large_family_is_one_class(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(3000)}" for _ in range(200)]
    texts = [" ".join([*base[:at], f"edit{i}", *base[at + 1 :]]) for i, at in enumerate(rng.choices(range(200), k=150))]
    docs = spark.createDataFrame(list(enumerate([*texts, *texts[:50], "another text of its own"])), "doc_id long, text string")
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert {row.class_id for row in rows if row.doc_id < 200} == {0} and all(row.n_links > 0 for row in rows if row.doc_id < 200)
    assert [(row.class_id, row.n_links) for row in rows if row.doc_id == 200] == [(200, 0)]


def test_all_links_of_a_large_family_are_counted(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(300):
        own = list(base)
        for at in rng.sample(range(150), rng.randint(1, 4)):
            own[at] = f"edit{i}"
        texts.append(" ".join(own))
    texts += texts[:20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = [sum(jaccard(a, b) >= 0.8 for b in texts) - 1 for a in texts]
    assert min(links) < max(links) and max(links) > 2 * near_duplicates.PART
    assert {row.doc_id: row.n_links for row in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(links))


def test_parities_never_differ_in_more_groups_than_the_sets_in_shingles():
    rng = np.random.default_rng(5)
    for size, changed in [(1, 1), (40, 3), (150, 16), (150, 60), (5000, 900)]:
        first = np.unique(rng.integers(1 << 63, size=size, dtype=np.uint64))
        second = np.unique(np.concatenate([first[changed:], rng.integers(1 << 63, size=changed, dtype=np.uint64)]))
        bits = near_duplicates.parities(first) ^ near_duplicates.parities(second)
        differing = int(np.unpackbits(bits.view(np.uint8)).sum())
        assert differing <= len(np.setxor1d(first, second))
        assert changed > 60 or differing >= changed
