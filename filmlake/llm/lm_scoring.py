"""Score documents with a log-bilinear model (see ``log_bilinear``) trained on the corpus itself.

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Every training
token is counted and trained on exactly once: in each round, tasks train model replicas on their own
partitions, and the replicas are averaged (McDonald, Hall and Mann, 2010).

The most frequent words get their own symbols. The rest are assigned to classes, which the network treats
like words, both as targets and as context. A class's probability is split among its words in proportion to
their smoothed counts, so probabilities sum to one over the full vocabulary plus one unseen word. Only a
bounded number of the highest counts (the head) is broadcast; the rest (the tail) are looked up with a join.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.batches import (
    pack_binary_array,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    split_words,
    sum_sequences,
    unpack_binary_array,
)
from filmlake.llm.corpus import (
    document_id,
    document_text,
    hash_bucket,
    get_most_frequent,
    stored,
)
from filmlake.llm.log_bilinear import END, UNSEEN, LogBilinear
from filmlake.operators.bounded import collect_bounded, create_local_df
from filmlake.operators.joins import lookup
from filmlake.storage import checkpoint

SMOOTHING = 0.1
FOLDS = 10

# Words are never empty, so the empty string represents the end token in the counts table.
_END_TOKEN = ""
_FIRST_WORD_ID = max(UNSEEN, END) + 1
_SYMBOL_DTYPE = np.dtype("<u2")
_MAX_HEAD_WORD_BYTES = 64
_MAX_LANES = 2**14
_ROWS_PER_BLOCK = 128
_NORMALIZER_ROWS_PER_TASK = 512
_SLICE_BYTES = 2**23
_SYMBOL_SLICE_BYTES = 2**21
_NETWORK_SCHEMA = "shape string, weights binary, squares binary"


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    The top ``words`` words are predicted individually and the rest are grouped into up to ``classes`` classes,
    for a total under 65,535. The top ``head_words`` counts are broadcast, and each task trains on about
    ``lane_tokens`` tokens per round.
    """

    words: int = 8_190
    context_sizes: tuple[int, int] = (4_096, 1_024)
    width: int = 16
    rounds: int = 4
    lane_tokens: int = 2_500_000
    head_words: int = 400_000
    seed: int = 0
    classes: int = 4_096


@dataclass(frozen=True)
class LanguageModel:
    """A language model that is trained once, e.g. on a trusted corpus, and reused to score other documents.

    ``counts`` holds the counts of all training tokens and remains distributed.
    """

    shape: ModelConfig
    counts: DataFrame
    vocabulary: _Vocabulary
    network: LogBilinear

    @classmethod
    def fit(cls, docs: DataFrame, config: ModelConfig = ModelConfig()) -> LanguageModel:
        """Train on all rows of ``docs``. If it is empty, the end token and an unseen word are equally likely."""
        return _fit_and_encode(_texts(docs, held_out=F.lit(False)), config)[0]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document independently, returning the columns of ``score_documents`` except ``held_out``."""
        encoded_df = stored(
            _encode(_texts(docs, held_out=F.lit(True)), self.vocabulary),
            "token-symbols",
        )
        return _scores(self, encoded_df).drop("held_out")

    def write(self, path: str) -> None:
        """Save the model to a new directory."""
        self.counts.write.parquet(f"{path}/counts", compression="zstd")
        row = (
            json.dumps(asdict(self.shape)),
            self.network.weights.tobytes(),
            self.network.squares.tobytes(),
        )
        create_local_df(self.counts.sparkSession, [row], _NETWORK_SCHEMA).write.parquet(
            f"{path}/network"
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model saved by ``write``."""
        config_json, *buffers = (
            spark.read.schema(_NETWORK_SCHEMA).parquet(f"{path}/network").first()
        )
        config = ModelConfig(**json.loads(config_json))
        counts_df = spark.read.parquet(f"{path}/counts")
        vocabulary = _Vocabulary.of(counts_df, config)
        weights, squared_grad_sums = (
            np.frombuffer(buffer, np.float32) for buffer in buffers
        )
        network = _init_model(vocabulary, config)
        if weights.size != network.weights.size:
            raise ValueError(
                f"the network in {path} does not fit its counts; learn the model again"
            )
        network = replace(
            network,
            weights=weights.reshape(-1, config.width),
            squares=squared_grad_sums,
        )
        return cls(config, counts_df, vocabulary, network)


def score_documents(docs: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Return ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per document.

    One tenth of the documents, selected by the CRC-32 of the id, is held out from counting and training,
    as are rows with a null id. ``score`` is the text's log10 probability under the model, and ``base_score``
    is its log10 probability under the smoothed unigram counts. Null or blank text yields only the end token.
    Duplicate rows are counted and scored separately. Results are independent of the input partitioning.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return _scores(
        *_fit_and_encode(_texts(docs, F.coalesce(fold == 0, F.lit(True))), config)
    )


def perplexity(score: Column | str = "score") -> Column:
    """Convert a ``score_documents`` score to per-token perplexity, which is comparable across text lengths."""
    return F.pow(10.0, -F.try_divide(score, "n_tokens"))


@dataclass(frozen=True)
class _Vocabulary:
    """Training token totals and the most frequent words, the first ``predicted`` of which get their own symbols.

    The remaining ``words`` are assigned to classes round-robin, and tail words by CRC-32. ``class_masses``
    holds the sum of the smoothed counts in each class. Empty classes get no symbol.
    """

    tokens: int
    distinct: int
    ends: int
    words: pa.StringArray
    counts: np.ndarray
    predicted: int
    class_masses: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, config: ModelConfig) -> _Vocabulary:
        end_count = F.sum(F.when(F.col("token") == _END_TOKEN, F.col("count")))
        token_count, distinct_count, end_count = (
            value or 0
            for value in counts_df.agg(F.sum("count"), F.count("*"), end_count).first()
        )
        short_words_df = counts_df.filter(
            F.octet_length("token").between(1, _MAX_HEAD_WORD_BYTES)
        )
        head = get_most_frequent(short_words_df, "token", config.head_words)
        num_predicted = min(
            config.words,
            head.num_rows,
            np.iinfo(_SYMBOL_DTYPE).max - _FIRST_WORD_ID - config.classes,
        )
        if config.classes < 1 or num_predicted < 0:
            raise ValueError(f"cannot number {config.classes} classes")
        head_words = head["token"].combine_chunks()
        head_counts = head["count"].to_numpy()
        class_masses = _compute_class_counts(
            counts_df, head_words, head_counts, num_predicted, config.classes
        )
        return cls(
            token_count,
            distinct_count,
            end_count,
            head_words,
            head_counts,
            num_predicted,
            class_masses,
        )

    @property
    def mass(self) -> float:
        """The sum of the smoothed counts of all tokens plus one unseen word."""
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def symbol_counts(self) -> np.ndarray:
        word_counts = self.counts[: self.predicted] + SMOOTHING
        counts = np.concatenate(
            [
                np.zeros(_FIRST_WORD_ID),
                word_counts,
                self.class_masses[self.class_masses > 0],
            ]
        )
        counts[UNSEEN], counts[END] = SMOOTHING, self.ends + SMOOTHING
        return counts

    def class_logs(self) -> np.ndarray:
        """Return the log10 smoothed count for class symbols and ``UNSEEN``, and 0 for all other symbols."""
        log_counts = np.log10(self.symbol_counts())
        log_counts[: _FIRST_WORD_ID + self.predicted] = 0
        log_counts[UNSEEN] = math.log10(SMOOTHING)
        return log_counts

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return each text's symbols, its token statistics from the head counts, and its ``tail`` (non-head) words."""
        words, offsets = split_words(pc.ascii_lower(texts))
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        in_tail = rank == len(self.words)
        is_rare = rank >= self.predicted
        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[rank]
        tail_words = words.filter(in_tail)
        tail_offsets = lengths_to_offsets(in_tail)[offsets]
        tail_positions = np.flatnonzero(in_tail) - np.repeat(
            offsets[:-1], np.diff(tail_offsets)
        )
        class_ids = (rank - self.predicted) % len(self.class_masses)
        class_ids[in_tail] = _hash_to_classes(tail_words, len(self.class_masses))
        is_nonempty = self.class_masses > 0
        class_symbols = np.where(
            is_nonempty,
            _FIRST_WORD_ID + self.predicted + np.cumsum(is_nonempty) - 1,
            UNSEEN,
        ).astype(_SYMBOL_DTYPE)
        symbols = np.where(
            is_rare, class_symbols[class_ids], rank + _FIRST_WORD_ID
        ).astype(_SYMBOL_DTYPE)
        return {
            "symbols": pack_binary_array(
                np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))
            ),
            "tail": build_list_array(tail_words, tail_offsets),
            "tail_places": build_list_array(
                tail_positions.astype(np.int32), tail_offsets
            ),
            "n_tokens": np.diff(offsets) + 1,
            "n_head": np.diff(offsets - tail_offsets) + (self.ends > 0),
            "head_logs": sum_sequences(log_counts, offsets)
            + math.log10(self.ends + SMOOTHING),
            "rare_logs": sum_sequences(log_counts * is_rare, offsets),
        }


def _hash_to_classes(words: pa.StringArray, num_classes: int) -> np.ndarray:
    return (
        np.fromiter(
            map(zlib.crc32, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
            np.int64,
        )
        % num_classes
    )


def _compute_class_counts(
    counts_df: DataFrame,
    head_words: pa.StringArray,
    head_counts: np.ndarray,
    num_predicted: int,
    num_classes: int,
) -> np.ndarray:
    """Compute smoothed class counts by aggregating all words by hash, then reassigning the head words by rank."""
    class_col = (F.crc32(F.col("token").cast("binary")) % num_classes).alias("class")
    class_totals_df = (
        counts_df.filter(F.col("token") != _END_TOKEN)
        .groupBy(class_col)
        .agg(F.sum("count"), F.count("*"))
    )
    class_ids, *aggregates = (
        column.to_numpy()
        for column in collect_bounded(class_totals_df, num_classes).columns
    )
    totals = np.zeros((num_classes, 2), np.int64)
    head_totals = np.column_stack([head_counts, np.ones_like(head_counts)])
    totals[class_ids] = np.column_stack(aggregates)
    np.subtract.at(totals, _hash_to_classes(head_words, num_classes), head_totals)
    np.add.at(
        totals,
        np.arange(len(head_words) - num_predicted) % num_classes,
        head_totals[num_predicted:],
    )
    return totals @ np.array([1, SMOOTHING])


def _texts(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.select(document_id(), held_out.alias("held_out"), document_text())


def _fit_and_encode(
    texts_df: DataFrame, config: ModelConfig
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the texts that are not held out, and return it along with all texts encoded as symbols."""
    counts_df = stored(_count_tokens(texts_df.filter("not held_out")), "token-counts")
    vocabulary = _Vocabulary.of(counts_df, config)
    encoded_df = stored(_encode(texts_df, vocabulary), "token-symbols")
    return (
        LanguageModel(
            config,
            counts_df,
            vocabulary,
            _train(encoded_df.filter("not held_out"), vocabulary, config),
        ),
        encoded_df,
    )


def _scores(model: LanguageModel, encoded_df: DataFrame) -> DataFrame:
    vocabulary = model.vocabulary
    joined_df = encoded_df.drop("tail", "tail_places").join(
        _compute_tail_counts(encoded_df, model.counts), "row", "left"
    )
    scored_df = _score_symbols(joined_df, model.network, vocabulary.class_logs())
    tail_log_sum = F.coalesce("tail_logs", F.lit(0.0))
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (
            F.col("head_logs")
            + tail_log_sum
            - F.col("n_tokens") * math.log10(vocabulary.mass)
        ).alias("base_score"),
        (F.col("symbol_logs") + F.col("rare_logs") + tail_log_sum).alias("score"),
    )


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
            words, _ = split_words(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(
                words.value_counts().flatten(), names=["token", "count"]
            )
            yield pa.record_batch({"token": [_END_TOKEN], "count": [batch.num_rows]})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition_tokens, "token string, count bigint"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def _encode(texts_df: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    broadcast_vocab = texts_df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = _Vocabulary(**broadcast_vocab.value)
        for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "held_out")}
                | local_vocab.encode(batch["text"])
            )

    schema = (
        "doc_id bigint, held_out boolean, symbols binary, tail array<string>, tail_places array<int>, "
        "n_tokens bigint, n_head bigint, head_logs double, rare_logs double"
    )
    return texts_df.mapInArrow(encode_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _compute_tail_counts(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Aggregate each row's tail words: the number seen in training, ``unseen`` positions and the sum of log counts."""
    tail_df = encoded_df.select(
        "row", F.inline(F.arrays_zip("tail", "tail_places")).alias("token", "place")
    )
    # Sum as decimals so the result does not depend on the aggregation order.
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    log_count_sum = (
        F.sum((log_count * 1e12).cast("long").cast("decimal(18, 0)")).cast("double")
        / 1e12
    )
    joined_df = lookup(tail_df, counts_df, on=["token"], spread_by=["row"])
    unseen_positions = F.collect_list(
        F.when(F.col("count").isNull(), F.col("place"))
    ).alias("unseen")
    return joined_df.groupBy("row").agg(
        F.count("count").alias("n_tail"),
        log_count_sum.alias("tail_logs"),
        unseen_positions,
    )


def _init_model(vocabulary: _Vocabulary, config: ModelConfig) -> LogBilinear:
    return LogBilinear.untrained(
        vocabulary.symbol_counts(), config.context_sizes, config.width, config.seed
    )


def _train(
    encoded_df: DataFrame, vocabulary: _Vocabulary, config: ModelConfig
) -> LogBilinear:
    model = _init_model(vocabulary, config)
    num_partitions = min(
        _MAX_LANES,
        max(
            1, math.ceil(vocabulary.tokens / max(1, config.rounds * config.lane_tokens))
        ),
    )
    bucketed_df = encoded_df.select(
        "doc_id",
        "symbols",
        hash_bucket(num_partitions * config.rounds, "doc_id").alias("lane"),
    )
    for round_idx in range(config.rounds):
        round_df = bucketed_df.filter(
            F.col("lane").between(
                round_idx * num_partitions, (round_idx + 1) * num_partitions - 1
            )
        )
        shuffled_df = round_df.repartitionById(
            num_partitions, F.col("lane")
        ).sortWithinPartitions(F.hash("doc_id"), "symbols")
        model = _train_round(model, shuffled_df, config.seed)
    return model


def _train_round(model: LogBilinear, train_df: DataFrame, seed: int) -> LogBilinear:
    """Train one replica per partition, then average their parameters in row blocks, weighted by token count."""
    num_blocks = math.ceil(len(model.weights) / _ROWS_PER_BLOCK)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, num_tokens = model.copy(), 0
        for batch in rebatch_by_bytes(batches, "symbols", _SYMBOL_SLICE_BYTES):
            symbols, offsets = unpack_binary_array(batch["symbols"], _SYMBOL_DTYPE)
            replica.learn(
                symbols,
                offsets,
                np.random.default_rng([seed, batch["lane"][0].as_py(), num_tokens]),
            )
            num_tokens += len(symbols)
        if num_tokens:
            values = [
                rows.tobytes()
                for rows in np.array_split(
                    np.column_stack([replica.weights, replica.squares]), num_blocks
                )
            ]
            yield pa.record_batch(
                {
                    "block": np.arange(num_blocks),
                    "tokens": np.full(num_blocks, num_tokens),
                    "values": values,
                }
            )

    def average_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, num_tokens = 0.0, 0
        for batch in batches:
            values, _ = unpack_binary_array(batch["values"], np.float32)
            weighted_sum += batch["tokens"].to_numpy() @ values.reshape(
                batch.num_rows, -1
            )
            num_tokens += pc.sum(batch["tokens"]).as_py()
        yield pa.record_batch(
            {
                "block": [key[0].as_py()],
                "values": [(weighted_sum / num_tokens).astype(np.float32).tobytes()],
            }
        )

    replicas_df = train_df.mapInArrow(
        train_partition, "block bigint, tokens bigint, values binary"
    )
    averaged = collect_bounded(
        replicas_df.groupBy("block").applyInArrow(
            average_block, "block bigint, values binary"
        ),
        num_blocks,
    )
    if not averaged.num_rows:
        return model
    state = unpack_binary_array(
        averaged.sort_by("block")["values"].combine_chunks(), np.float32
    )[0].reshape(len(model.weights), -1)
    return replace(model, weights=state[:, :-1].copy(), squares=state[:, -1].copy())


def _broadcast_normalizers(spark: SparkSession, model: LogBilinear) -> list[Broadcast]:
    """Compute ``log_normalizers`` in row chunks on the executors, then collect and broadcast one chunk at a time."""

    def compute_normalizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                log_normalizers = model.log_normalizers(
                    slice(start, start + _NORMALIZER_ROWS_PER_TASK)
                )
                yield pa.record_batch(
                    {
                        "rows": [len(log_normalizers)],
                        "logs": [log_normalizers.tobytes()],
                    }
                )

    num_tasks = math.ceil(model.previous_rows / _NORMALIZER_ROWS_PER_TASK)
    offsets_df = spark.range(
        0, model.previous_rows, _NORMALIZER_ROWS_PER_TASK, num_tasks
    )
    chunks = checkpoint(
        offsets_df.mapInArrow(compute_normalizers, "rows bigint, logs binary")
    ).toLocalIterator()
    return [
        spark.sparkContext.broadcast(
            np.frombuffer(buffer, np.float32).reshape(num_rows, -1)
        )
        for num_rows, buffer in chunks
    ]


def _score_symbols(
    encoded_df: DataFrame, model: LogBilinear, class_log_counts: np.ndarray
) -> DataFrame:
    """Replace each row's symbols with ``symbol_logs``, the sum of their log10 probabilities minus ``class_log_counts``."""
    broadcast_chunks = _broadcast_normalizers(encoded_df.sparkSession, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_normalizers = np.concatenate([chunk.value for chunk in broadcast_chunks])
        for batch in rebatch_by_bytes(batches, "symbols", _SYMBOL_SLICE_BYTES):
            symbols, offsets = unpack_binary_array(batch["symbols"], _SYMBOL_DTYPE)
            unseen_positions, unseen_offsets = flatten_lists(batch["unseen"])
            symbols = symbols.copy()
            symbols[
                np.repeat(offsets[:-1], np.diff(unseen_offsets))
                + unseen_positions.to_numpy()
            ] = UNSEEN
            log_probs = (
                model.log_probabilities(symbols, offsets, log_normalizers)
                / math.log(10)
                - class_log_counts[symbols]
            )
            yield batch.drop_columns(["symbols", "unseen"]).append_column(
                "symbol_logs", pa.array(sum_sequences(log_probs, offsets))
            )

    schema = (
        encoded_df.drop("symbols", "unseen")
        .withColumn("symbol_logs", F.lit(None).cast("double"))
        .schema
    )
    return encoded_df.withColumn("unseen", F.coalesce("unseen", F.array())).mapInArrow(
        score_partition, schema
    )
