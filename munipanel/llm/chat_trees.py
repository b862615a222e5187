"""Pack conversations into prefix trees so that shared prefixes are trained on once.

Conversations that start with the same turns are merged into a tree whose tokens are stored in
depth-first order. Position ids and attention intervals let a model process each path through the
tree as if it were a standalone conversation.

Sorting conversations by their turns is equivalent to a depth-first traversal of the forest. Spark
range-partitions and sorts them, and each task merges every conversation with the previous one. A
prefix shared by millions of conversations is thus spread across many tasks and trees, at the cost
of one copy per tree.

Conversations with too many turns for any context window are first split into sections. Each section
is treated as a conversation whose position ids continue from the previous section, so no task
collects more than one section at a time.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.llm.chat_template import (
    ASSISTANT,
    VOCABULARY,
    ChatTokenizer,
    parse,
    unescape,
)
from munipanel.llm.tasks import (
    Batches,
    arrow_row_type,
    batch_by_weight,
    map_batches,
    share,
)
from munipanel.operators.frames import union_by_name
from munipanel.operators.joins import LookupTable
from munipanel.operators.ranking import with_running_total
from munipanel.sources.scratch import StagedResult

MAX_TOKENS = 16_384
MAX_CONVERSATIONS = 1024

# Each section has at most 2**SECTION_BITS turns.
SECTION_BITS = 10

TREE_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, ancestors: array<struct<start: int, end: int>>, n_conversations: int
    >>,
    conversations array<struct<conv_id: long, section: long, last_node: int>>
"""
CONVERSATION_SCHEMA = """
    conv_id long, section long, formatted string,
    turns array<struct<role: string, text: string>>, loss_text string
"""

_TOKENS_PER_BATCH = 2**19
_DIGESTS_PER_BATCH = 2**13

Turn = tuple[str, str]
Interval = tuple[int, int]
Member = tuple[int, int]


@dataclass
class _Node:
    turn: Turn
    number: int
    start: int
    position: int
    ids: np.ndarray
    loss_mask: np.ndarray
    ancestors: list[Interval]
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def positions(self) -> np.ndarray:
        return np.arange(self.position, self.position + len(self.ids), dtype=np.int32)

    def with_ancestors(self) -> list[Interval]:
        """Return a child's attention intervals, merging adjacent ones so a chain needs only one."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _Tree:
    """A prefix tree built from sorted conversations, so inserts only branch off the latest path."""

    def __init__(self, first_position: int = 0) -> None:
        self.first_position = first_position
        self.tokens = 0
        self.conversations: list[tuple[int, int, int]] = []
        self._nodes: list[_Node] = []
        self._path: list[_Node] = []

    def shared_turns(self, turns: list[Turn]) -> int:
        matches = [
            node.turn == turn for node, turn in zip(self._path, turns, strict=False)
        ]
        return [*matches, False].index(False)

    def add(
        self, member: Member, prefix_len: int, suffix: list[tuple[Turn, list, slice]]
    ) -> None:
        del self._path[prefix_len:]
        for turn, ids, text_slice in suffix:
            loss_mask = np.zeros(len(ids), dtype=bool)
            loss_mask[text_slice] = turn[0] == ASSISTANT
            parent = self._path[-1] if self._path else None
            node = _Node(
                turn,
                number=len(self._nodes),
                start=self.tokens,
                position=(
                    parent.position + len(parent.ids) if parent else self.first_position
                ),
                ids=np.array(ids, dtype=np.int32),
                loss_mask=loss_mask,
                ancestors=parent.with_ancestors() if parent else [],
            )
            self._nodes.append(node)
            self._path.append(node)
            self.tokens = node.end
        for node in self._path:
            node.n_conversations += 1
        self.conversations.append((*member, self._path[-1].number))

    def row(self) -> tuple:
        nodes = self._nodes
        return (
            np.concatenate([node.ids for node in nodes]),
            np.concatenate([node.positions() for node in nodes]),
            np.concatenate([node.loss_mask for node in nodes]),
            [
                (node.start, node.end, node.ancestors, node.n_conversations)
                for node in nodes
            ],
            self.conversations,
        )


def build_prefix_trees(
    turns: DataFrame, max_tokens: int = MAX_TOKENS, vocabulary: str = VOCABULARY
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    input_ids: the tokens of each distinct turn in the tree, in depth-first order.
    position_ids: each token's position within the conversations that contain it.
    loss_mask: true for assistant text tokens, excluding delimiters.
    nodes: each turn's token range ``[start, end)``. Its tokens attend to the ``ancestors``
        intervals and to earlier tokens in the turn. ``n_conversations`` is their loss weight.
    conversations: each member's ``conv_id``, ``section`` and last node.

    A conversation's first 1,024 turns form section 0 regardless of their numbering, the next 1,024
    section 1, and so on. Position ids continue across sections, but attention does not. Each
    section belongs entirely to one tree. A tree has at most ``MAX_CONVERSATIONS`` members and
    exceeds ``max_tokens`` only if a single member does. Tree boundaries may depend on the
    partitioning, but each conversation's content does not.

    Turns are ordered by ``turn`` (nulls last), then role and text. A null role or text is treated
    as an empty string, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id``
    are dropped. Empty input returns no rows.
    """
    tokenizer = share(turns.sparkSession, ChatTokenizer(vocabulary))
    row_type = arrow_row_type(TREE_SCHEMA)

    def merge_conversations(batches: Batches) -> Batches:
        conversations = (
            (
                (conv_id, section),
                position,
                [(turn["role"], turn["text"]) for turn in messages],
            )
            for batch in batches
            for conv_id, section, messages, position in zip(
                *batch.to_pydict().values(), strict=True
            )
        )
        trees = _build_trees(conversations, tokenizer.value, max_tokens)
        rows = ((tree.row(), tree.tokens) for tree in trees)
        yield from batch_by_weight(rows, row_type, _TOKENS_PER_BATCH)

    turn_hashes = F.transform("turns", lambda turn: F.xxhash64(turn))
    sections = _build_sections(turns, tokenizer).withColumn("path", turn_hashes)
    sort_keys = ["first_position", "path", "conv_id", "section"]
    sorted_df = sections.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_batches(sorted_df.drop("path"), merge_conversations, TREE_SCHEMA)


def read_conversations(trees: DataFrame, vocabulary: str = VOCABULARY) -> DataFrame:
    """Decode the output of ``build_prefix_trees`` into one row per conversation section.

    Each section is decoded from the tokens its last turn attends to. Returns ``conv_id``,
    ``section``, the ``formatted`` text, the parsed ``turns``, and the unescaped ``loss_text``
    selected by the loss mask.
    """
    tokenizer = share(trees.sparkSession, ChatTokenizer(vocabulary))
    row_type = arrow_row_type(CONVERSATION_SCHEMA)

    def decode_tree(tree: pa.StructScalar) -> Iterator[tuple[tuple, int]]:
        ids = np.asarray(tree["input_ids"].values)
        loss_mask = np.asarray(tree["loss_mask"].values)
        decode = tokenizer.value.decode
        for member in tree["conversations"].as_py():
            last_node = tree["nodes"][member["last_node"]].as_py()
            spans = [*last_node["ancestors"], last_node]
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            formatted = decode(ids[indices].tolist())
            loss_text = unescape(decode(ids[indices][loss_mask[indices]].tolist()))
            row = (
                member["conv_id"],
                member["section"],
                formatted,
                parse(formatted),
                loss_text,
            )
            yield row, len(indices)

    def decode_batches(batches: Batches) -> Batches:
        tree_structs = (tree for batch in batches for tree in batch.to_struct_array())
        rows = (row for tree in tree_structs for row in decode_tree(tree))
        yield from batch_by_weight(rows, row_type, _TOKENS_PER_BATCH)

    projected_df = trees.select("input_ids", "loss_mask", "nodes", "conversations")
    return map_batches(projected_df, decode_batches, CONVERSATION_SCHEMA)


def compute_digests(trees: DataFrame, vocabulary: str = VOCABULARY) -> DataFrame:
    """Compute digests per ``conv_id`` to check stored trees against the source without full texts.

    n_turns, turns_sha256: the turn count, and a digest of each turn's role and text on two lines.
    loss_chars, loss_sha256: the length and digest of ``loss_text``.
    formatted_chars: the length of the formatted text.

    Hashing is sequential, so all sections of a split conversation stream through one task in order.
    Single-section conversations are not shuffled.
    """
    schema = """
        conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long
    """
    row_type = arrow_row_type(schema)

    def hash_conversation(conv_id: int, conv_sections: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for section in conv_sections:
            for turn in section["turns"]:
                turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(section["loss_text"].encode())
            n_turns += len(section["turns"])
            loss_chars += len(section["loss_text"])
            formatted_chars += section["formatted"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def hash_batches(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (hash_conversation(*group), 1)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        yield from batch_by_weight(digests, row_type, _DIGESTS_PER_BATCH)

    sections = read_conversations(trees, vocabulary).withColumn(
        "formatted", F.length("formatted")
    )
    grouped = trees.select(F.explode("conversations.conv_id").alias("conv_id")).groupBy(
        "conv_id"
    )
    split_conv_ids, parts = LookupTable(
        grouped.count().filter(F.col("count") > 1), "conv_id"
    ), [sections]
    if split_conv_ids.count:
        unsplit_df, split_df = (
            split_conv_ids.join(sections, how) for how in ("anti", "semi")
        )
        parts = [
            unsplit_df,
            split_df.repartition("conv_id").sortWithinPartitions("conv_id", "section"),
        ]
    return union_by_name(map_batches(part, hash_batches, schema) for part in parts)


def _build_sections(turns: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return the ordered ``turns`` and ``first_position`` for each ``conv_id`` and ``section``."""
    message_cols = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    ]
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.struct(*message_cols).alias("said"),
    )
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), entry.alias("entry")
    )
    turn_counts = rows.groupBy("conv_id").count()
    long_conv_ids = LookupTable(
        turn_counts.filter(F.col("count") > 2**SECTION_BITS), "conv_id"
    )
    split_dfs = []
    if long_conv_ids.count:
        rows, split_dfs = long_conv_ids.join(rows, "anti"), [
            _split_long_conversations(long_conv_ids.join(rows, "semi"), tokenizer)
        ]
    zero = F.lit(0).cast("long")
    return union_by_name(
        [_collect_turns(rows, zero).withColumn("first_position", zero), *split_dfs]
    )


def _split_long_conversations(rows: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Split long conversations into sections, ranking turns and counting tokens in chunks."""

    def count_tokens(batches: Batches) -> Batches:
        encode = tokenizer.value.encode_turn
        for batch in batches:
            counts = [
                sum(len(encode(**turn)[0]) for turn in turns.as_py())
                for turns in batch["turns"]
            ]
            yield batch.append_column("tokens", pa.array(counts, pa.int64()))

    ranked_df = with_running_total(rows, ["conv_id"], ["entry"], F.lit(1))
    sections = _collect_turns(ranked_df, F.shiftright("before", SECTION_BITS))
    schema = (
        "conv_id long, section long, turns array<struct<role: string, text: string>>"
    )
    with StagedResult(
        map_batches(sections, count_tokens, f"{schema}, tokens long")
    ) as staged:
        offsets_df = with_running_total(
            staged.rows, ["conv_id"], ["section"], F.col("tokens")
        )
    return offsets_df.select(*sections.columns, F.col("before").alias("first_position"))


def _collect_turns(rows: DataFrame, section: Column) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list("entry"))["said"]
    return rows.groupBy("conv_id", section.alias("section")).agg(
        sorted_turns.alias("turns")
    )


def _build_trees(
    conversations: Iterable[tuple[Member, int, list[Turn]]],
    tokenizer: ChatTokenizer,
    max_tokens: int,
) -> Iterator[_Tree]:
    def encode_turns(turns: list[Turn]) -> list[tuple[Turn, list, slice]]:
        return [(turn, *tokenizer.encode_turn(*turn)) for turn in turns]

    tree = _Tree()
    for member, position, turns in conversations:
        prefix_len = tree.shared_turns(turns) if position == tree.first_position else 0
        suffix = encode_turns(turns[prefix_len:])
        exceeds_limit = (
            suffix and tree.tokens + sum(len(ids) for _, ids, _ in suffix) > max_tokens
        )
        if (
            not prefix_len
            or exceeds_limit
            or len(tree.conversations) == MAX_CONVERSATIONS
        ):
            if tree.conversations:
                yield tree
            tree, prefix_len, suffix = (
                _Tree(position),
                0,
                encode_turns(turns[:prefix_len]) + suffix,
            )
        tree.add(member, prefix_len, suffix)
    if tree.conversations:
        yield tree
