"""Language of a text by compression.

Text of a language shares most fragments with other text of it. So each text is
compressed with sample text of every known language as a raw-content dictionary, and the
language whose dictionary leaves the smallest size wins. A narrow win is measured again
with a slower, more thorough search; if it stays narrow, the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: What a model learns from: so many texts a language, and so many bytes of each.
SAMPLE_TEXTS, SAMPLE_BYTES = 64, 512

#: Texts are compressed in pieces, so that the dictionary counts more than their own past.
PIECE_BYTES = 2000

FAST, THOROUGH, NARROW = 6, 12, 0.03

NO_LETTERS = re.compile(r"[\W\d_]+")

UNKNOWN = "und"


def letters(text: str) -> bytes:
    """The words of a text in lower case between spaces, without digits and marks."""
    words = NO_LETTERS.sub(" ", text.lower()).strip()
    # Signs such as fractions pass for letters in the pattern.
    return f" {words} ".encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


def fit_languages(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language of the labelled rows of ``docs`` (text, lang).

    It holds words of SAMPLE_TEXTS texts, those with the smallest hash, SAMPLE_BYTES from
    each: a fixed size however many rows there are. They may come from anywhere in a text;
    where depends on how it begins. Samples that are equal count once, so that copies don't
    fill the model. Rows without text or lang are ignored.
    """
    room = F.greatest(F.length("text") - 4 * SAMPLE_BYTES, F.lit(0)) + 1
    at = F.pmod(F.xxhash64(F.substring("text", 1, SAMPLE_BYTES)), room).cast("int") + 1
    start = F.substring("text", at, F.lit(4 * SAMPLE_BYTES))
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", start.alias("start"), F.xxhash64(start).alias("hash"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = labelled.select("lang", "hash").distinct().withColumn("_n", F.row_number().over(order))
    chosen = chosen.where(F.col("_n") <= SAMPLE_TEXTS).select("lang", "hash")
    sample = labelled.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("start").alias("start"))
    found: dict[str, list[bytes]] = {}
    for row in sample.select("lang", "start").collect():
        found.setdefault(row[0], []).append(letters(row[1])[:SAMPLE_BYTES])
    return {lang: b"".join(sorted(parts)) for lang, parts in sorted(found.items())}


class Sizes:
    """Compressed sizes of a text under every language's dictionary."""

    def __init__(self, model: dict[str, bytes], level: int):
        self.compress = []
        for sample in model.values():
            settings = zstandard.ZstdCompressionParameters.from_level(
                level, source_size=PIECE_BYTES, dict_size=len(sample),
                write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            self.compress.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=words).compress)

    def __call__(self, text: bytes) -> tuple[int, float]:
        """Number of the best language, and by what share it beats the second."""
        pieces = [text[at : at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]
        sizes = [sum(len(compress(piece)) for piece in pieces) for compress in self.compress]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((size for k, size in enumerate(sizes) if k != best), default=None)
        return best, 1.0 if second is None else 1 - sizes[best] / second


def language(text: str, model: dict[str, bytes], least_margin: float = 0.002) -> Column:
    """A struct of lang_pred, score and accepted for the text column of this name.

    ``lang_pred`` is ``und`` where the text is null or has no letter, or the model is
    empty. ``score`` is the margin between the two best languages, from 0 to 1;
    ``accepted`` is false for ``und`` and where the margin is below ``least_margin``.
    """
    names = list(model)

    @pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fast, thorough = Sizes(model, FAST), Sizes(model, THOROUGH)
        for texts in batches:
            rows = []
            for text in texts:
                words = letters(text) if text and names else b""
                if not words:
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                best, margin = fast(words)
                if margin < NARROW:
                    best, margin = thorough(words)
                rows.append((names[best], margin, margin >= least_margin))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return identify.asNondeterministic()(F.col(text))


def identify_languages(docs: DataFrame, model: dict[str, bytes], least_margin: float = 0.002) -> DataFrame:
    """Add lang_pred, score and accepted to every row of ``docs``; see :func:`language`."""
    place = "_language"
    found = docs.drop("lang_pred", "score", "accepted").withColumn(place, language("text", model, least_margin))
    return found.select("*", f"{place}.*").drop(place)
