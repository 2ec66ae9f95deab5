"""Token counts of whole texts, with a look-up table instead of a shuffle.

A tokenizer that drops white space and never joins characters across it gives a
text as many tokens as its space-separated pieces have together. So the counts
of frequent pieces, found in a bounded sample of documents, are sent to all
workers once, and each worker encodes the pieces it misses with the tokenizer
itself and remembers them in a bounded cache. The table only saves time: counts
are the tokenizer's own for every piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from starforge.llm.columns import SPACE_PATTERN

SAMPLE_DOCUMENTS = 2_000
FREQUENT_PIECES = 50_000
CACHED_PIECES = 400_000
CACHED_BYTES = 40


class PieceCounts(dict):
    """Tokens of each piece; a missing one is encoded and, if short, remembered."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[bytes, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: bytes) -> int:
        count = len(self.tokenizer.encode(piece.decode("utf-8"), add_special_tokens=False).ids)
        if len(piece) <= CACHED_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
                self.update(self.frequent)
            self[piece] = count
        return count


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its JSON file, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.encode("a b", add_special_tokens=False).ids != [
            i for word in "ab" for i in tokenizer.encode(word, add_special_tokens=False).ids]:
        raise ValueError("this tokenizer keeps white space, so pieces cannot be counted one by one")
    return tokenizer


def frequent_pieces(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> dict[bytes, int]:
    """Token counts of the most frequent pieces in about ``SAMPLE_DOCUMENTS`` documents."""
    sample = docs.select(F.col(text_col).alias("text")).sample(
        min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count())), seed=1)
    pieces = sample.select(F.explode(F.split("text", SPACE_PATTERN)).alias("piece")).where("piece <> ''")
    top = pieces.groupBy("piece").count().orderBy(F.desc("count"), "piece").limit(FREQUENT_PIECES)
    counts = PieceCounts(tokenizer, {})
    return {piece: counts[piece] for piece in (
        row["piece"].encode("utf-8") for row in top.where(F.octet_length("piece") <= CACHED_BYTES).collect())}


def token_count(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> Column:
    """The number of tokens of ``text_col``, without added special tokens; 0 for NULL.

    ``tokenizer_file`` is a file of the ``tokenizers`` library on the machine
    that builds the query; its content travels with the query.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    table = frequent_pieces(docs, load_tokenizer(definition), text_col)
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))

    @pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, table = shared.value
        counts = PieceCounts(load_tokenizer(definition), table)
        for texts in batches:
            yield pd.Series([sum(map(counts.__getitem__, (t or "").encode("utf-8").split())) for t in texts],
                            dtype="int64")

    return compute(F.col(text_col))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row; a NULL text counts as empty."""
    counted = docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs, tokenizer_file, text_col).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
