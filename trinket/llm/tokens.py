"""Encode text columns as token ids and decode them back, without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from trinket.functions.common import ColumnOrName
from trinket.llm import batches
from trinket.llm.bpe import Encoder, Vocabulary, decode_batch, parse_vocabulary
from trinket.llm.columns import sanitize_text
from trinket.storage.location import Location

# Larger than the default, since each distinct pre-token is encoded once per slice.
SLICE_BYTES = 2 << 20


class BytePairCodec:
    """A byte-level BPE tokenizer, loaded once and broadcast. Its size scales with the vocabulary.

    ``path`` points to a JSON file in the ``tokenizers`` library format. A path with a URI scheme
    can be on any file system Spark supports; otherwise it is local to where the job is submitted.
    """

    def __init__(self, spark: SparkSession, path: str):
        if "://" in path:
            content = Location(spark, path).read_bytes()
        else:
            with open(path, "rb") as file:
                content = file.read()
        batches.limit_arrow_batch_size(spark)
        self._vocabulary = spark.sparkContext.broadcast(
            tuple(parse_vocabulary(content))
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids, matching ``tokenizers`` without special tokens.

        Null or empty text gives an empty array. An added token that appears literally in the text
        is mapped to its id.
        """
        vocabulary = self._vocabulary

        @arrow_udf("array<int>")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(Vocabulary(*vocabulary.value))
            for batch in batches.release_memory_after(texts):
                yield from map(encoder.encode, batches.iter_slices(batch, SLICE_BYTES))

        return encode(sanitize_text(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text, including special tokens.

        A null array gives an empty string, null and unknown ids are skipped, and invalid UTF-8
        bytes are replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        @arrow_udf("string")
        def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, texts in _decode_slices(Vocabulary(*vocabulary.value), id_batches):
                yield texts

        return decode(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of the token ``ids`` and their decoded ``text``, encoding only once."""
        vocabulary = self._vocabulary

        @arrow_udf("ids array<int>, text string")
        def with_decoded_text(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for columns in _decode_slices(Vocabulary(*vocabulary.value), id_batches):
                yield pa.StructArray.from_arrays(columns, ["ids", "text"])

        return with_decoded_text(self.encode(text))


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids`` and the token count ``n_tokens``.

    Null or empty text has no tokens. Duplicate rows are kept and get identical ids. Other columns
    are preserved unless an output column has the same name. Empty input gives empty output.
    """
    encoded_df = docs.withColumn("token_ids", codec.encode(text_col))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode_tokens(
    docs: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``text`` column decoded from each row's token ids."""
    return docs.withColumn("text", codec.decode(ids_col))


def _decode_slices(
    vocabulary: Vocabulary, id_batches: Iterator[pa.Array]
) -> Iterator[list[pa.Array]]:
    """Yield token ids and decoded texts per slice, to avoid holding a full batch of results."""
    tokens = pa.array(vocabulary.tokens, pa.large_binary())
    for batch in batches.release_memory_after(id_batches):
        token_counts = batch.value_lengths().fill_null(0).to_numpy()
        for start, stop in batches.slice_bounds(token_counts, batches.SLICE_BYTES):
            ids = batch[start:stop]
            yield [ids, pa.array(decode_batch(tokens, ids), pa.string())]
