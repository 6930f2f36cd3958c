"""Compute exact token counts without materializing tokens.

The tokenizer is compiled into a deterministic transducer whose transitions record how many tokens they emit. A span
of text then defines a composable state map from entry state to exit state and token count. This is used at two
levels. Spark splits texts into blocks, so no task has to hold a long text, and composes their maps with a scan over
each text. Each task splits its blocks into chunks, runs thousands of them through the transition table in a
vectorized pass, and composes their maps with a parallel scan. Only state maps are shuffled, never texts.
"""

import marshal
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
)

from tillhouse.functions.columns import let
from tillhouse.llm.arrays import start_offsets, rebatch_by_text_size
from tillhouse.llm.bpe_states import END, START_STATE, State, TokenizerRules
from tillhouse.llm.byte_bpe import read_definition
from tillhouse.llm.documents import document_key, semi_join_keys, text_or_empty
from tillhouse.llm.worker_memory import checkpoint_in_small_batches, resident
from tillhouse.operators.frames import union_all
from tillhouse.workers import distribute_library
from tillhouse.workspace import checkpointed

CHUNK_BYTES = 192
# Preceding bytes used to predict a chunk's entry state. The state rarely depends on more context than this.
LOOK_BACK_BYTES = 24
# Blocks use a longer lookback because a misprediction is much more expensive for them.
WARMUP_BYTES = 256

# A worker resets its transition table between batches once it exceeds this many transitions.
MAX_TRANSITIONS = 1_500_000

_HASH_MULTIPLIER = 0x9E3779B1
_EMPTY_SLOT = 0xFFFFFFFF


def count_tokens(
    docs: DataFrame, tokenizer_file: str, block_chunks: int = 64
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 text length) and `n_tokens` for each input row.

    Counts match the `tokenizers` library without special tokens added; an added token that appears in a text counts
    as one token. Null texts are treated as empty, and texts are never truncated. Rows are independent, so null and
    duplicate ids pass through. Other columns are ignored, and empty input produces an empty result.
    """
    distribute_library(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        read_definition(tokenizer_file)
    )
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )

    transitions = checkpoint_in_small_batches(
        _compute_block_transitions(
            _split_into_blocks(texts, block_chunks * CHUNK_BYTES), definition
        )
    )
    is_single_block = (col("start") == 0) & col("is_last")
    composed = checkpointed(
        _compose_block_transitions(transitions.filter(~is_single_block))
    )
    parts = [transitions.filter(is_single_block), composed.filter("linked")]
    # In a long repeating pattern, the state depends on where the run began. Reprocess such texts as a single block.
    mispredicted = composed.filter(~col("linked"))
    if not mispredicted.isEmpty():
        fallback_blocks = semi_join_keys(texts, col("key"), mispredicted).withColumns(
            {"lead_in": lit(b""), "is_last": lit(True)}
        )
        parts.append(_compute_block_transitions(fallback_blocks, definition))
    return union_all(part.select("key.doc_id", "n_bytes", "n_tokens") for part in parts)


def _split_into_blocks(texts: DataFrame, block_size: int) -> DataFrame:
    """Explode texts into blocks with `key`, `row`, `start`, `text`, `lead_in` (the preceding bytes) and `is_last`."""

    def split_text(text: Column) -> Column:
        def build_block(start: Column) -> Column:
            warmup_length = least(start, lit(WARMUP_BYTES))
            return struct(
                start.alias("start"),
                substring(text, start + 1, block_size).alias("text"),
                substring(text, start - warmup_length + 1, warmup_length).alias(
                    "lead_in"
                ),
                (length(text) - start <= block_size).alias("is_last"),
            )

        return transform(
            sequence(lit(0), greatest(length(text) - 1, lit(0)), lit(block_size)),
            build_block,
        )

    with_row_ids = texts.withColumn("row", monotonically_increasing_id())
    return with_row_ids.select("key", "row", inline(let(col("text"), split_text)))


def _compute_block_transitions(blocks: DataFrame, definition: Broadcast) -> DataFrame:
    """Replace each block's bytes with its `entry` state (predicted from `lead_in`), `exit` state and `n_tokens`."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            inputs = (
                batch[name].to_pylist() for name in ("text", "lead_in", "is_last")
            )
            transitions = resident(Transducer, definition.value).map_blocks(*inputs)
            passthrough = batch.drop_columns(["text", "lead_in"])
            yield pa.record_batch(
                [*passthrough.columns, *map(pa.array, transitions)], schema.names
            )

    with_sizes = blocks.withColumn("n_bytes", length("text").cast("long"))
    schema = (
        with_sizes.drop("text", "lead_in")
        .schema.add("entry", "binary")
        .add("exit", "binary")
        .add("n_tokens", "long")
    )
    return with_sizes.mapInArrow(map_batches, schema)


def _compose_block_transitions(transitions: DataFrame) -> DataFrame:
    """Sum block counts per text. `linked` is true if every block's entry state matches the previous exit state."""
    text_window = Window.partitionBy("row").orderBy("start")
    totals = {name: F.sum(name).over(text_window) for name in ("n_bytes", "n_tokens")}
    return (
        transitions.withColumn("linked", lag("exit").over(text_window) == col("entry"))
        .withColumns({**totals, "linked": every("linked").over(text_window)})
        .filter("is_last")
    )


class Transducer:
    """A token-counting transducer. The full transition table is too large to build, so it is compiled lazily.

    State ids begin at 0, the start state. An *input key* is `state << 8 | byte`; an *outcome* is `state << 8 | tokens`.
    The pairs are stored in an open-addressing hash table that both NumPy and plain Python can probe.
    """

    def __init__(self, definition: str, slot_bits: int = 22):
        self._rules = TokenizerRules(definition)
        self._first_slot_bits = slot_bits
        self._forget()

    def map_blocks(
        self,
        blocks: Sequence[bytes],
        lead_ins: Sequence[bytes],
        is_last: Sequence[bool],
    ) -> tuple[list[bytes], list[bytes], np.ndarray]:
        """Return each block's entry state, exit state and token count. States serialize identically on all workers.

        Every block except the last of its text must contain a whole number of chunks.
        """
        if self._transitions > MAX_TRANSITIONS:
            self._forget()
        padded = [
            (
                block + bytes([END]) * (CHUNK_BYTES - len(block) % CHUNK_BYTES)
                if last
                else block
            )
            for block, last in zip(blocks, is_last, strict=True)
        ]
        chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, CHUNK_BYTES)
        block_starts = start_offsets(
            np.array([len(block) // CHUNK_BYTES for block in padded])
        )
        entry_states = [self._run(0, lead_in)[0] for lead_in in lead_ins]
        exit_states, counts = compose_transitions(
            *self._state_maps(chunks, block_starts, entry_states)
        )
        get_serialized = self._states.__getitem__
        return (
            list(map(get_serialized, entry_states)),
            list(map(get_serialized, exit_states[block_starts])),
            counts[block_starts],
        )

    def _state_maps(
        self, chunks: np.ndarray, block_starts: np.ndarray, entry_states: list[int]
    ) -> tuple[list[int], ...]:
        """Build the chunks' state maps as rows of exit state, token count and link to the next chunk's matching row.

        Row `i` is chunk `i` run from its predicted state. Further rows are appended until every reachable exit state
        is covered by the next chunk's map. The last chunk of a block links to -1.
        """
        start_states = np.zeros(len(chunks), np.uint32)
        predicted = np.roll(
            self._run_side_by_side(start_states, chunks[:, -LOOK_BACK_BYTES:])[0], 1
        )
        predicted[block_starts] = entry_states
        next_chunks = np.arange(1, len(chunks) + 1)
        next_chunks[block_starts - 1] = -1
        chunk_exits, chunk_counts = self._run_side_by_side(predicted, chunks)
        exit_states = chunk_exits.tolist()
        counts = chunk_counts.tolist()
        links = next_chunks.tolist()

        extra_rows: dict[tuple[int, int], int] = {}
        for row in np.flatnonzero(
            (next_chunks >= 0) & (chunk_exits != predicted[next_chunks])
        ).tolist():
            while (chunk := links[row]) >= 0 and exit_states[row] != predicted[chunk]:
                links[row] = extra_rows.setdefault(
                    (chunk, exit_states[row]), len(links)
                )
                if links[row] < len(links):
                    break
                state, count = self._run(exit_states[row], chunks[chunk].tobytes())
                row = len(links)
                exit_states.append(state)
                counts.append(count)
                links.append(int(next_chunks[chunk]))
        return exit_states, counts, links

    def _run(self, state: int, chunk: bytes) -> tuple[int, int]:
        total = 0
        for byte in chunk:
            state, count = divmod(self._outcome(state << 8 | byte), 256)
            total += count
        return state, total

    def _run_side_by_side(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized `_run` over many chunks. Keys that miss on the first probe fall back to a scalar lookup."""
        outcomes = states << 8
        totals = np.zeros(len(states), np.uint32)
        for column in np.ascontiguousarray(chunks.T):
            keys = outcomes & 0xFFFFFF00 | column
            slots = self._slots.take(
                keys * _HASH_MULTIPLIER >> (32 - self._slot_bits), axis=0
            )
            outcomes = slots[:, 1].copy()
            misses = np.flatnonzero(slots[:, 0] != keys)
            outcomes[misses] = list(map(self._outcome, keys[misses].tolist()))
            totals += outcomes & 0xFF
        return outcomes >> 8, totals

    def _outcome(self, key: int) -> int:
        index = self._find(key)
        if self._cells[index] == key:
            return self._cells[index + 1]
        state, count = self._rules.step(
            marshal.loads(self._states[key >> 8]), key & 0xFF
        )
        if count > 0xFF or len(self._states) >= _EMPTY_SLOT >> 8:
            raise OverflowError("A transition does not fit the table")
        outcome = self._number(state) << 8 | count
        self._cells[index], self._cells[index + 1] = key, outcome
        self._transitions += 1
        if 2 * self._transitions > len(self._slots):
            self._lay_out(
                self._slot_bits + 1,
                self._slots[self._slots[:, 0] != _EMPTY_SLOT].tolist(),
            )
        return outcome

    def _find(self, key: int) -> int:
        """Return the cell index of `key`, or of the first empty slot found by linear probing."""
        index = 2 * ((key * _HASH_MULTIPLIER & _EMPTY_SLOT) >> (32 - self._slot_bits))
        while self._cells[index] not in (key, _EMPTY_SLOT):
            index = (index + 2) % len(self._cells)
        return index

    def _number(self, state: State) -> int:
        # Serialized states use a third of the memory. Marshal version 2 encodes equal values identically.
        serialized = marshal.dumps(state, 2)
        if serialized not in self._numbers:
            self._numbers[serialized] = len(self._states)
            self._states.append(serialized)
        return self._numbers[serialized]

    def _lay_out(self, slot_bits: int, transitions: list[list[int]]) -> None:
        self._slot_bits, self._slots = slot_bits, np.full(
            (2**slot_bits, 2), _EMPTY_SLOT, np.uint32
        )
        self._cells = memoryview(self._slots.reshape(-1))
        for key, outcome in transitions:
            index = self._find(key)
            self._cells[index], self._cells[index + 1] = key, outcome

    def _forget(self) -> None:
        self._states, self._numbers, self._transitions = [], {}, 0
        self._number(START_STATE)
        self._lay_out(self._first_slot_bits, [])


def compose_transitions(
    exit_states: Sequence[int], counts: Sequence[int], links: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final state and the token count from each state map row to the end of its block.

    Uses pointer jumping: each step composes every row with its successor, doubling the number of chunks it covers.
    """
    exit_states = np.append(exit_states, 0)
    counts = np.append(counts, 0)
    links = np.append(links, -1)
    while links.max() >= 0:
        exit_states = np.where(links >= 0, exit_states[links], exit_states)
        counts = counts + counts[links]
        links = links[links]
    return exit_states[:-1], counts[:-1]
