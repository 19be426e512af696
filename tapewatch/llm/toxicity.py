"""Toxicity from the nearest labelled examples.

A text is a TF-IDF vector of the words and word beginnings that labelled toxic
texts have far more often than others, and of one term for all its other words,
so that a stray word in a long text weighs little. The labelled examples lie in
an inverted index in blocks, each with the largest weight that a term has there.
Blocks are searched in the order of the best cosine that these maxima allow,
until none can hold a nearer example than those found: the neighbours are exact.
They vote by distance, and the votes are calibrated on the examples themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tapewatch.llm.work import hashed_sample, text_slices

#: ASCII letters in lower case; all other ASCII separates words.
LETTERS = bytes(c if c > 127 or 96 < c < 123 else c + 32 if 64 < c < 91 else 32 for c in range(256))
#: Characters of the word beginnings that are terms, besides whole words.
BEGINNINGS = range(4, 11)
BLOCK = 64
#: Words of a vocabulary lookup that a worker remembers.
REMEMBERED = 500_000


def word_counts(text: str | None) -> Counter[str]:
    return Counter(text.lower().encode("utf-8", "surrogatepass").translate(LETTERS).decode("utf-8", "surrogatepass").split() if text else [])


def terms_of(word: str) -> list[str]:
    """The whole word, then its beginnings from the longest."""
    return [f"{word} ", *(word[:n] for n in reversed(BEGINNINGS) if len(word) >= n)]


def choose_terms(texts: list[Counter[str]], toxic: np.ndarray, least_texts: int = 4, ratio: float = 8.0) -> dict[str, int]:
    """Terms in at least `least_texts` toxic texts and `ratio` times as often there
    as in the others."""
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for words, bad in zip(texts, toxic, strict=True):
        if bad:
            inside.update({term for word in words for term in terms_of(word)})
    inside = Counter({term: n for term, n in inside.items() if n >= least_texts})
    for words, bad in zip(texts, toxic, strict=True):
        if not bad:
            outside.update({term for word in words for term in terms_of(word) if term in inside})
    bad, good = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    chosen = sorted(term for term, n in inside.items() if n / bad >= ratio * (outside[term] + 0.5) / good)
    return {term: at + 1 for at, term in enumerate(chosen)}


class Examples:
    """Labelled examples with equal vectors together, in a block-max index."""

    def __init__(self, terms: dict[str, int], neighbours: int = 15):
        self.terms, self.neighbours = terms, neighbours
        self.seen: dict[str, int] = {}
        self.answers: dict[tuple, tuple[float, list[int]]] = {}
        self.idf = np.ones(len(terms) + 1)
        self.edges, self.rates = np.zeros(1), np.zeros(1)

    def term(self, word: str) -> int:
        """The number of the longest term that the word has, or 0."""
        if (number := self.seen.get(word)) is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            number = self.seen[word] = next((self.terms[x] for x in terms_of(word) if x in self.terms), 0)
        return number

    def key(self, words: Counter[str]) -> tuple:
        """Term frequencies, as far as vectors tell them apart; 0 stands for other words."""
        counts: dict[int, int] = {}
        for word, n in words.items():
            number = self.term(word)
            counts[number] = counts.get(number, 0) + n
        if len(counts) < 2 and 0 in counts or not counts:
            return ()
        other = counts.pop(0, 0)
        return (other.bit_length(), *sorted(counts.items()))

    def vector(self, key: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of length 1."""
        if not key:
            return np.zeros(1, np.int64), np.ones(1)
        terms = np.array([0, *(term for term, _ in key[1:])])
        counts = np.array([1.0 + key[0] / 4, *(n for _, n in key[1:])])
        weights = (1 + np.log(np.maximum(counts, 1))) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def fit(self, texts: list[Counter[str]], toxic: np.ndarray, ids: np.ndarray) -> None:
        groups: dict[tuple, list[int]] = {}
        for at, words in enumerate(texts):
            groups.setdefault(self.key(words), []).append(at)
        found = np.zeros(len(self.idf))
        for key, rows in groups.items():
            found[[0, *(term for term, _ in key[1:])]] += len(rows)
        self.idf = 1 + np.log((1 + len(texts)) / (1 + found))
        keys = sorted(groups)  # alike vectors meet in a block
        self.bad = np.array([int(toxic[groups[key]].sum()) for key in keys], float)
        self.all = np.array([len(groups[key]) for key in keys], float)
        self.example = np.array([ids[groups[key]].min() for key in keys], np.int64)
        vectors = [self.vector(key) for key in keys]
        self.blocks = -(-len(keys) // BLOCK)
        at = np.repeat(np.arange(len(keys)), [len(terms) for terms, _ in vectors])
        terms, weights = (np.concatenate([vector[part] for vector in vectors]) for part in (0, 1))
        order = np.lexsort((at, terms))
        self.place, self.weight = at[order], weights[order]
        # Where a term's postings of each block begin, and their largest weight.
        cell = terms[order] * self.blocks + self.place // BLOCK
        self.begin = np.searchsorted(cell, np.arange(len(self.idf) * self.blocks + 1))
        self.most = np.zeros(len(self.idf) * self.blocks)
        np.maximum.at(self.most, cell, self.weight)
        self.most = self.most.reshape(len(self.idf), self.blocks)
        self.base = float(self.bad.sum() / max(self.all.sum(), 1))
        self.calibrate(keys)

    def nearest(self, key: tuple) -> tuple[np.ndarray, np.ndarray]:
        """The nearest groups of examples that have `neighbours` examples together, and their cosines."""
        terms, weights = self.vector(key)
        limit = weights @ self.most[terms]
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-limit, kind="stable"):
            if len(places) and self.all[places].sum() >= self.neighbours and limit[block] < cosines[-1]:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                start, end = self.begin[term * self.blocks + block : term * self.blocks + block + 2]
                scores[self.place[start:end] - block * BLOCK] += weight * self.weight[start:end]
            own = np.flatnonzero(scores > 0)
            places, cosines = np.append(places, own + block * BLOCK), np.append(cosines, scores[own])
            order = np.lexsort((places, -cosines))
            enough = int(np.searchsorted(np.cumsum(self.all[places[order]]), self.neighbours)) + 1
            places, cosines = places[order[:enough]], cosines[order[:enough]]
        return places, cosines

    def vote(self, key: tuple, without: float | None = None) -> tuple[float, list[int]]:
        """Votes for toxic, weighted by distance; `without` leaves out one example
        of the text's own group, toxic if it is 1."""
        places, cosines = self.nearest(key)
        bad, total = self.bad[places].copy(), self.all[places].copy()
        if without is not None and len(places) and cosines[0] > 1 - 1e-9:
            bad[0], total[0] = bad[0] - without, total[0] - 1
        weight = 1 / (0.02 + 1 - np.minimum(cosines, 1)) * np.minimum(1, self.neighbours / np.maximum(total, 1))
        return float((weight @ bad + self.base) / (weight @ total + 1)), self.example[places].tolist()

    def calibrate(self, keys: list[tuple]) -> None:
        """Toxic share by vote, rising, from votes on each example by the others."""
        rows = []
        for key, bad, total in zip(keys, self.bad, self.all, strict=True):
            rows += [(self.vote(key, kind)[0], kind, n) for kind, n in ((1.0, bad), (0.0, total - bad)) if n]
        pools: list[list[float]] = []
        for vote, kind, n in sorted(rows):
            pools.append([vote, kind * n, n])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1][1:] = [pools[-1][1] + last[1], pools[-1][2] + last[2]]
        self.edges = np.array([pool[0] for pool in pools] or [0.0])
        self.rates = np.array([(pool[1] + self.base) / (pool[2] + 1) for pool in pools] or [self.base])

    def score(self, text: str | None) -> tuple[float, list[int]]:
        key = self.key(word_counts(text))
        if (known := self.answers.get(key)) is None:
            if len(self.answers) >= 100_000:
                self.answers.clear()
            vote, near = self.vote(key)
            known = self.answers[key] = float(self.rates[max(0, np.searchsorted(self.edges, vote, "right") - 1)]), near[:5]
        return known


def learn_examples(docs: DataFrame, labels: DataFrame, labelled_rows: int = 12_000, id_col: str = "doc_id", text_col: str = "text") -> Examples | None:
    """Fit on about `labelled_rows` rows of `labels` (`doc_id`, `toxic` 1 or 0),
    the only texts that reach the driver; equal texts count once."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    chosen = hashed_sample(known, id_col, labelled_rows)
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).where(F.col(text_col).isNotNull()).toPandas()
    rows = rows.sort_values(id_col).drop_duplicates(text_col)
    if rows.empty:
        return None
    texts, toxic = [word_counts(text) for text in rows[text_col]], rows["toxic"].to_numpy() == 1
    examples = Examples(choose_terms(texts, toxic))
    examples.fit(texts, toxic, rows[id_col].to_numpy(np.int64))
    examples.seen.clear()
    return examples


def toxicity(spark, examples: Examples | None, text_col: str = "text") -> Column:
    """Struct of a text's `score` (0 to 1) and `evidence`, ids of the nearest examples."""
    shared = spark.sparkContext.broadcast(examples)

    @arrow_udf("struct<score:double,evidence:array<bigint>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in batches:
            out = [own.score(text) if own else (0.0, []) for part in text_slices(texts) for text in part]
            scores, near = zip(*out, strict=True) if out else ([], [])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(near, pa.list_(pa.int64()))], names=["score", "evidence"])

    return judge.asNondeterministic()(text_col)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: its id, `score`, `predicted` (1 from a score of 0.5), `evidence`.

    A null or empty text is scored as one without telling words. Repeated rows
    are scored each. Without labelled texts every score is 0.
    """
    examples = learn_examples(docs, labels, id_col=id_col, text_col=text_col, **options)
    found = docs.select(id_col, toxicity(docs.sparkSession, examples, text_col).alias("found"))
    return found.select(id_col, "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")
