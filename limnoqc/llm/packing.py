"""Tokenize documents and pack them into training sequences by bounded-space best fit.

Packing is online (Csirik and Johnson, "Bounded space on-line bin packing: best is better than
first", 2001): each piece is assigned a position on arrival, so tokens stream through a task and
the packer tracks only the free space of its open sequences. Pieces arrive in waves sized to fit
the open sequences. Each wave is sorted by descending length, so its short pieces fill the gaps
before a sequence has to be closed.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from limnoqc.llm.tables import read_corpus_table
from limnoqc.llm.tasks import SLICE_BYTES, ship_package, iter_slices, to_struct_array
from limnoqc.llm.words import TokenizedTexts, flatten_bytes
from limnoqc.llm.words import iter_text_chunks as text_pieces
from limnoqc.operators.skew import NO_HOT_GROUPS, HotGroups, find_hot_groups
from limnoqc.session import get_shuffle_partitions, set_default_arrow_batch_size
from limnoqc.workspace import materialize

SEQUENCE_TOKENS = 4096
MAX_OPEN_SEQUENCES = 1024
DOCUMENTS_PER_SHARD = 16_384
TEXT_BYTES_PER_SHARD = 64 * 2**20
# A token rarely covers fewer than two bytes of text.
TEXT_BYTES_PER_WAVE = 2 * MAX_OPEN_SEQUENCES * SEQUENCE_TOKENS
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_BYTES_PER_TOKEN_ID = 4
_MAX_CACHE_BYTES = 48 * 2**20
_MAX_CACHE_BATCHES = 1000
_ENCODE_BATCH_SIZE = 4096
_PIECES_PER_BATCH = 512
_EMPTY_WORD_CACHE = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())


class _Encoder:
    """Encode texts as packed token ids, with a word cache for tokenizers that ignore whitespace."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _EMPTY_WORD_CACHE

    def whole(self, texts: pa.Array) -> list[bytes]:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def word_by_word(self, texts: pa.Array) -> list[bytes]:
        return [
            b"".join(chunks) for chunks in zip(*map(self._words, text_pieces(texts)))
        ]

    def _words(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(texts)
        token_bytes, lengths = flatten_bytes(
            self._recall(words.vocabulary).take(words.ids)
        )
        end_offsets = np.r_[0, np.cumsum(lengths)][np.cumsum(words.counts)]
        return [ids.tobytes() for ids in np.split(token_bytes, end_offsets[:-1])]

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Encode distinct words through an Arrow cache, which uses a fifth of a dict's memory."""
        hit_indices = pc.index_in(self._known["word"], value_set=vocabulary)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        encoded = []
        for start in range(0, len(new_words), _ENCODE_BATCH_SIZE):
            encoded += self.whole(new_words[start : start + _ENCODE_BATCH_SIZE])
        new_entries = pa.table([new_words, encoded], schema=_EMPTY_WORD_CACHE.schema)

        num_batches = self._known["ids"].num_chunks
        is_full = (
            self._known.nbytes > _MAX_CACHE_BYTES or num_batches > _MAX_CACHE_BATCHES
        )
        self._known = (
            new_entries if is_full else pa.concat_tables([self._known, new_entries])
        )
        ids = pa.chunked_array(
            [*cached_ids.chunks, *new_entries["ids"].chunks], pa.binary()
        )
        return ids.combine_chunks().take(np.argsort(np.r_[hit_indices, miss_indices]))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)


def release_tokenizer() -> None:
    """Free the tokenizer and word cache that this process reuses across tasks."""
    _get_encoder.cache_clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian unsigned 32-bit integers). A null or empty text yields only `end_id`, and
    duplicate rows yield duplicate pieces.

    Args:
        tokenizer_path: A `tokenizers` JSON file. Only the driver needs access to it.
        word_by_word: Several times faster, with identical ids, if the tokenizer drops whitespace
            and never merges across it. Long texts are then processed in chunks, using about
            8 bytes of memory per token; otherwise each text is passed to the tokenizer whole.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    eos_bytes = end_id.to_bytes(_BYTES_PER_TOKEN_ID, "little")

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece_index, start in enumerate(
            range(0, len(ids) // _BYTES_PER_TOKEN_ID, capacity)
        ):
            token_bytes = ids[
                start * _BYTES_PER_TOKEN_ID : (start + capacity) * _BYTES_PER_TOKEN_ID
            ]
            yield doc_id, piece_index, start, len(
                token_bytes
            ) // _BYTES_PER_TOKEN_ID, token_bytes

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for texts, doc_ids in iter_slices(
                batch["text"], batch["doc_id"], max_bytes=2 * SLICE_BYTES
            ):
                encoded = (
                    encoder.word_by_word(texts)
                    if word_by_word
                    else encoder.whole(texts)
                )
                pieces = (
                    piece
                    for doc_id, ids in zip(doc_ids.to_pylist(), encoded)
                    for piece in split_into_pieces(doc_id, ids + eos_bytes)
                )
                while piece_batch := list(islice(pieces, _PIECES_PER_BATCH)):
                    columns = list(map(pa.array, zip(*piece_batch), _PIECE_TYPES))
                    yield pa.record_batch(
                        columns, ["doc_id", "piece", "start", "length", "ids"]
                    )

    rows = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return rows.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


class BestFitPacker:
    """Online bin packer that assigns each item to the open bin with the tightest fit.

    Bit f of a bitmask is set if an open bin has f free tokens, so finding the tightest fit or the
    fullest bin is a lowest-set-bit lookup. If a new bin is needed while `max_open` are open, the
    fullest one is closed.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._free_spaces = 0
        self._bins_by_free: defaultdict[int, list[int]] = defaultdict(list)
        self.open_bins = 0
        self.used_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item of `length` tokens to a bin and return its bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece has {length} tokens; a sequence takes 1 to {self._capacity}"
            )
        if candidate_mask := self._free_spaces >> length << length:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            if self.open_bins == self._max_open and length < self._capacity:
                self._take_fullest(self._free_spaces)
            bin_id = self.used_bins
            free_space = self._capacity
            self.used_bins += 1
        if remaining := free_space - length:
            self._bins_by_free[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self.open_bins += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins_by_free[free_space].pop()
        if not self._bins_by_free[free_space]:
            self._free_spaces ^= 1 << free_space
        self.open_bins -= 1
        return bin_id, free_space


class ShardLayout(NamedTuple):
    """The number of shards (one packer each) in a corpus and the number of waves per shard."""

    shards: int
    waves: int


def plan_shard_layout(documents: DataFrame) -> ShardLayout:
    """Plan enough shards for `pack_pieces` to scale out, each large enough to pack efficiently."""
    row_count, text_bytes = documents.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    shards = (
        max(row_count // DOCUMENTS_PER_SHARD, text_bytes // TEXT_BYTES_PER_SHARD) + 1
    )
    return ShardLayout(shards, text_bytes // shards // TEXT_BYTES_PER_WAVE + 1)


def _add_shuffle_keys(pieces: DataFrame, hot_ids: HotGroups) -> DataFrame:
    """Wrap each piece in a `row` with hash key `ticket`, shared by duplicates of non-hot ids."""
    key_columns = ["row.doc_id", "row.piece", "row.length"]
    rows = pieces.select("doc_id", F.struct("*").alias("row"))
    if not hot_ids:
        return rows.select("row", F.xxhash64(*key_columns).alias("ticket"))
    rows = hot_ids.with_pieces(rows, ["doc_id"], "spread")
    salt = F.when(F.col("spread") > 1, F.monotonically_increasing_id())
    # Materialize the keys, since a retried task could number its rows in a different order.
    return materialize(
        rows.select("row", F.xxhash64(*key_columns, salt).alias("ticket"))
    )


def pack_pieces(
    pieces: DataFrame,
    shards: int,
    waves: int = 1,
    capacity: int = SEQUENCE_TOKENS,
    max_open: int = MAX_OPEN_SEQUENCES,
    hot_ids: HotGroups = NO_HOT_GROUPS,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    A hash of `doc_id` and `piece` assigns pieces to shards and waves, and breaks ties on length.
    The result is therefore independent of input partitioning and stable across task retries.
    Duplicates of a piece are processed a full pass apart, so they rarely share a sequence.

    Args:
        waves: Packing is tightest if one wave of a shard fills nearly `max_open` sequences.
        hot_ids: Skewed ids, including null, that repeat too often for one packer. Their pieces are
            salted across all packers by input position, so input order then affects the result.
    """
    ship_package(pieces.sparkSession)
    num_tasks = min(shards, get_shuffle_partitions(pieces.sparkSession))
    shard_keys = ["task", "shard"]
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*shard_keys, "ticket").orderBy(F.xxhash64("row"))
    )
    wave = F.pmod(F.xxhash64("ticket"), F.lit(waves))
    sorted_pieces = (
        _add_shuffle_keys(pieces.drop("sequence_id", "offset"), hot_ids)
        .withColumn("shard", F.pmod("ticket", F.lit(shards)))
        .withColumn("task", (F.col("shard") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .withColumn("repeat", duplicate_rank)
        .sortWithinPartitions(
            *shard_keys, "repeat", wave, F.desc("row.length"), "ticket"
        )
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_positions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # A reused worker would otherwise keep its tokenizer in memory during the shuffle read.
        release_tokenizer()
        # A task processes its shards sequentially, so only the latest packer is needed.
        get_packer = lru_cache(maxsize=1)(
            lambda shard_id: BestFitPacker(capacity, max_open)
        )
        for shard_ids, lengths in batches:
            items = zip(shard_ids.to_pylist(), lengths.to_pylist())
            positions = [
                get_packer(shard_id).place(length) for shard_id, length in items
            ]
            bin_ids, offsets = np.array(positions, np.int64).reshape(-1, 2).T
            yield to_struct_array(
                sequence_id=bin_ids * shards + shard_ids.to_numpy(), offset=offsets
            )

    # The UDF depends on preceding rows, so Spark must not move a filter or a sort across it.
    packed = sorted_pieces.withColumn(
        "place", assign_positions.asNondeterministic()("shard", "row.length")
    )
    return packed.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids` and its pieces' `doc_ids` and `offsets`, in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the default tokenizer, adding `ids_crc32` for verifying stored sequences.

    Args:
        tokenizer_dir: Directory containing `TOKENIZER_FILE`. Defaults to the TOKENIZER_DIR
            environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(documents, path, word_by_word=True)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Pack the pieces from `tokenize_with_checksums`, shuffling token ids only if `with_ids`."""
    pieces = tokenize_with_checksums(documents, tokenizer_dir)
    layout = plan_shard_layout(documents)
    hot_ids = find_hot_groups(documents, ["doc_id"])
    return pack_pieces(
        pieces if with_ids else pieces.drop("ids"), *layout, hot_ids=hot_ids
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 4096-token sequences, with its checksum."""
    set_default_arrow_batch_size(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(documents, tokenizer_dir, with_ids=False)
