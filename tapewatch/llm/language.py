"""Language of a text by compression: a text is shortest when encoded with a
dictionary of its own language.

Each language's dictionary is raw text of that language. The words of a whole
document, in lower case, are encoded with every dictionary in pieces of a few
kilobytes, so that long texts lean on the dictionary throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tapewatch.llm.work import text_slices

#: ASCII but letters separates words.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
PIECE_BYTES = 4096


def words_of(text: str) -> list[bytes]:
    """The text's words in lower case."""
    return text.lower().encode("utf-8", "surrogatepass").translate(LETTERS).split()


def learn_dictionaries(docs: DataFrame, texts_per_language: int = 200, dictionary_bytes: int = 64 << 10,
                       text_characters: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw dictionaries of at most `dictionary_bytes`, from about
    `texts_per_language` texts of each language, of which `text_characters` from
    a place set by the id's hash are used. Rows without text or language teach
    nothing."""
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    steps = 1 << 30
    shares = known.groupBy(lang_col).agg(F.least(F.lit(1.0), texts_per_language / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64(F.lit(1), id_col), F.greatest(F.length(text_col) - text_characters, F.lit(1))).cast("int") + 1
    some = (known.join(F.broadcast(shares), lang_col)
            .where(F.pmod(F.xxhash64(F.lit(0), id_col, text_col), F.lit(steps)) < F.col("share") * steps)
            .select(lang_col, F.substr(text_col, place, F.lit(text_characters)).alias("part"), F.xxhash64(text_col).alias("at"))
            .dropDuplicates([lang_col, "at"]).orderBy(lang_col, "at").toPandas())
    out = {}
    for lang, parts in some.groupby(lang_col)["part"]:
        out[str(lang)] = b" ".join(word for part in parts for word in words_of(part))[:dictionary_bytes]
    return {lang: content for lang, content in out.items() if len(content) >= 8}


def language(dictionaries: dict[str, bytes], text_col: str = "text", level: int = 6, least_margin: float = 0.01) -> Column:
    """Struct of `lang` (`und` without letters), `score` (0 to 1, from how many
    bytes the next best language needs more) and `accepted`, false if that is
    under `least_margin` of the text's size."""
    langs = sorted(dictionaries)

    @arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = []
        for lang in langs:
            known = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level)
            encoders.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False).compress)
        for texts in batches:
            out = []
            for part in text_slices(texts):
                for text in part:
                    if not text or not langs or not any(map(str.isalpha, text)):
                        out.append(("und", 0.0, False))
                        continue
                    words = b" ".join(words_of(text))
                    pieces = [words[at : at + PIECE_BYTES] for at in range(0, len(words), PIECE_BYTES)]
                    sizes = np.array([sum(len(encode(piece)) for piece in pieces) for encode in encoders], float)
                    best = int(sizes.argmin())
                    more = np.delete(sizes, best) - sizes[best]
                    out.append((langs[best], float(1 / (1 + np.exp2(-more / 2).sum())), bool(not len(more) or more.min() >= least_margin * sizes[best])))
            columns = list(zip(*out, strict=True)) or [[]] * 3
            yield pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)], names=["lang", "score", "accepted"])

    return classify.asNondeterministic()(text_col)


def identify_languages(docs: DataFrame, learn_from: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: its id, `lang_pred`, `score`, `accepted`.

    `learn_from` has texts with their languages. A text that is null, empty or
    without letters is `und`, as are all if there is nothing to learn from; ties
    go to the first language by name.
    """
    dictionaries = learn_dictionaries(learn_from, id_col=id_col, text_col=text_col, **options)
    found = docs.select(id_col, language(dictionaries, text_col).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
