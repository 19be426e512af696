"""Quality rules judged together: rule statistics of each document and an
isolation forest over them.

Fixed rules reject a document that is plainly broken. The forest catches what
no single rule does: it is grown on statistics of documents labelled good, and
a document that random splits separate after few steps is unlike all of them.
Splits fall anywhere that a labelled document lies, good or not, so that a
statistic which all good documents share tells the others apart.
The path length below which a document goes is set on labelled rows that the
forest has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tapewatch.llm.work import hashed_sample, text_slices

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits")
COUNTS_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"
WINDOW = 5


def repeated_words(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document, how many words lie in a window of five words that its text
    has twice or more. `codes`: the words of all documents as numbers."""
    out = np.zeros(len(lengths), np.int64)
    ends = np.cumsum(lengths)
    total = len(codes)
    if total < WINDOW:
        return out
    doc = np.repeat(np.arange(len(lengths)), lengths)
    first = np.arange(total - WINDOW + 1)
    first = first[doc[first] == doc[first + WINDOW - 1]]
    if not len(first):
        return out
    # Number the pairs, then the fours, then the windows: exact, whatever the words.
    words = codes.astype(np.int64)
    span = int(words.max()) + 1
    pairs = np.append(pd.factorize(words[:-1] * span + words[1:])[0], 0).astype(np.int64)
    fours = pd.factorize(pairs[first] * (int(pairs.max()) + 1) + pairs[first + 2])[0].astype(np.int64)
    windows = pd.factorize(fours * span + words[first + 4])[0].astype(np.int64)
    twice = pd.Series(windows * len(lengths) + doc[first]).duplicated(keep=False).to_numpy()
    covered = np.zeros(total, bool)
    for step in range(WINDOW):
        covered[first[twice] + step] = True
    sums = np.concatenate([[0], np.cumsum(covered)])
    return sums[ends] - sums[ends - lengths]


def count_statistics(texts: list[str | None]) -> np.ndarray:
    """The statistics named in COUNTS, a row for each text; null counts as empty."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    flat: list[bytes] = []
    for row, text in zip(out, texts, strict=True):
        if not text:
            continue
        raw = text.encode("utf-8", "surrogatepass")
        words = raw.split()
        flat += words
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        row[:] = (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                  len(lines) - len(set(lines)), 0, len(lines),
                  len(raw) - len(raw.translate(None, UPPER)), len(raw) - len(raw.translate(None, DIGITS)))
    codes = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    out[:, 4] = repeated_words(codes, out[:, 0])
    return out


def all_statistics(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(count_statistics, text_slices(texts))])


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios that don't depend on a document's length, and its length. Roots
    spread the small ratios, where most documents lie."""
    words, chars, symbols, same, again, lines, upper, digits = counts.astype(float).T
    some, any_char = np.maximum(words, 1), np.maximum(chars, 1)
    ratios = [chars / some, symbols / some, symbols / any_char, same / np.maximum(lines, 1), again / some, upper / any_char, digits / any_char]
    return np.column_stack([np.log1p(words), *map(np.sqrt, ratios)])


def usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree over n rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.maximum(n - 1, 0))


@dataclass
class Forest:
    """Trees as arrays: feature (-1 at a leaf), split value, children, and the
    path length that ends at a leaf."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    threshold: float = 0.0

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, child, length in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := feature[at] >= 0).any():
                right = rows[every, np.maximum(feature[at], 0)] > split[at]
                at = np.where(inner, child[at] + right, at)
            total += length[at]
        return total / max(len(self.trees), 1)


def grow_tree(rows: np.ndarray, low: np.ndarray, high: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """A tree over `rows` that splits the space from `low` to `high`, also where
    no row lies: what falls there later ends at an early leaf."""
    depth_limit = int(np.ceil(np.log2(max(len(rows), 2))))
    nodes: list[list[float]] = [[-1, 0, 0, 0]]
    todo = [(0, rows, low, high, 0)]
    while todo:
        node, own, low, high, depth = todo.pop()
        varied = np.flatnonzero(high > low)
        if depth >= depth_limit or len(own) < 2 or not len(varied):
            nodes[node][3] = depth + float(usual_path(len(own)))
            continue
        feature = int(rng.choice(varied))
        split = float(rng.uniform(low[feature], high[feature]))
        right = own[:, feature] > split
        nodes[node][:3] = [feature, split, len(nodes)]
        below, above = high.copy(), low.copy()
        below[feature] = above[feature] = split
        todo += [(len(nodes), own[~right], low, below, depth + 1), (len(nodes) + 1, own[right], above, high, depth + 1)]
        nodes += [[-1, 0, 0, 0], [-1, 0, 0, 0]]
    table = np.array(nodes)
    return table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64), table[:, 3]


def fit_forest(counts: np.ndarray, good: np.ndarray, trees: int = 128, rows_per_tree: int = 512,
               clean_weight: float = 20.0, seed: int = 7) -> Forest:
    """Grow the forest on half of the good rows; set the threshold on the other
    rows, where losing a good document costs `clean_weight` times keeping a bad
    one. Without good rows to grow on, nothing is anomalous."""
    judged = ~base_failed(counts)
    rows, good = features(counts[judged]), good[judged]
    rng = np.random.default_rng(seed)
    half = rng.random(len(rows)) < 0.5
    clean = rows[good & half]
    if len(clean) < 2:
        return Forest([])
    low, high = rows.min(0), rows.max(0)
    forest = Forest([grow_tree(clean[rng.choice(len(clean), min(rows_per_tree, len(clean)), replace=False)], low, high, rng) for _ in range(trees)])
    paths, bad = forest.path_lengths(rows[~(good & half)]), ~good[~(good & half)]
    if not bad.any() or bad.all():
        forest.threshold = 0.0
        return forest
    order = np.argsort(paths, kind="stable")
    gain = np.cumsum(np.where(bad[order], 1 / bad.sum(), -clean_weight / (~bad).sum()))
    best = int(gain.argmax())
    if gain[best] > 0:
        after = paths[order][min(best + 1, len(order) - 1)]
        forest.threshold = float((paths[order][best] + after) / 2)
    return forest


def rule_counts(text_col: str) -> Column:
    """Struct of a text's rule statistics."""

    @arrow_udf(COUNTS_TYPE)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.StructArray.from_arrays([pa.array(column) for column in all_statistics(texts).T], names=list(COUNTS))

    return count(text_col)


def learn_forest(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000,
                 id_col: str = "doc_id", text_col: str = "text", **options) -> Forest:
    """Fit on a bounded sample: about `labelled_rows` rows of `labels`
    (`doc_id`, `quality` 1 or 0), whose statistics alone reach the driver."""
    known = labels.where(F.col("quality").isNotNull()).groupBy(id_col).agg(F.max("quality").alias("quality"))
    chosen = hashed_sample(known, id_col, labelled_rows)
    rows = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
            .select("quality", rule_counts(text_col).alias("counts")).select("quality", "counts.*").toPandas())
    return fit_forest(rows[list(COUNTS)].to_numpy(np.int64), rows["quality"].to_numpy() == 1, **options)


def verdict(forest: Forest, text_col: str = "text") -> Column:
    """Struct of a text's rule counts, `base_failed`, `path_length` and `kept`."""
    shape = COUNTS_TYPE[:-1] + ",base_failed:boolean,path_length:double,kept:boolean>"

    @arrow_udf(shape)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            table = all_statistics(texts)
            failed, paths = base_failed(table), forest.path_lengths(features(table))
            yield pa.StructArray.from_arrays(
                [*(pa.array(column) for column in table.T), pa.array(failed), pa.array(paths), pa.array(~failed & (paths >= forest.threshold))],
                names=[*COUNTS, "base_failed", "path_length", "kept"])

    return judge.asNondeterministic()(text_col)


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: its id, the rule counts, `base_failed`, `path_length`, `kept`.

    A null or empty text has no words and fails the base rules. Repeated rows
    are judged each on their own; a null id is kept as it is. Without labelled
    rows only the base rules decide.
    """
    forest = learn_forest(docs, labels, id_col=id_col, text_col=text_col, **options)
    return docs.select(id_col, verdict(forest, text_col).alias("judged")).select(id_col, "judged.*")


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents, in all their columns, that pass the rules and the forest."""
    forest = learn_forest(docs, labels, **options)
    columns = [F.col(f"doc.`{name}`") for name in docs.columns]
    judged = docs.select(F.struct("*").alias("doc"), verdict(forest, options.get("text_col", "text")).alias("judged"))
    return judged.where("judged.kept").select(*columns)
