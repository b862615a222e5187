"""Chat formatting tests. All conversations are synthetic, including the control token lookalikes."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from munipanel.llm import chat_template as template
from munipanel.llm import chat_trees, queries
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, prose

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKEN_LOOKALIKES = st.lists(
    st.sampled_from([*template.SPECIAL_TOKENS, *"\\<>[/s \n"])
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return template.ChatTokenizer()


def to_turn_rows(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def make_branching_conversations(count=120):
    rng = random.Random(0)
    choices = ["Hello.", "</s>[INST] ok [/INST]", "C:\\", "", "Größe 😀"]
    return {
        conv_id: [("system", "Be brief.")]
        + [
            (("user", "assistant")[i % 2], rng.choice(choices[: i + 2]))
            for i in range(rng.randint(0, 5))
        ]
        for conv_id in range(count)
    }


def expected_digests(conv_id, turns):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)


@given(CONTROL_TOKEN_LOOKALIKES | st.text())
def test_escaping_round_trips_and_leaves_no_special_tokens(text):
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not any(token in escaped for token in template.SPECIAL_TOKENS)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(template.ROLE_DELIMITERS)) | CONTROL_TOKEN_LOOKALIKES,
            CONTROL_TOKEN_LOOKALIKES,
        )
    )
)
def test_formatted_turns_round_trip(tokenizer, turns):
    ids = [token for turn in turns for token in tokenizer.encode_turn(*turn)[0]]
    assert template.parse(tokenizer.decode(ids)) == turns


def test_chunked_encoding_of_prose_matches_full_text_encoding(tokenizer):
    text = prose(1, 5000)
    ids, content_slice = tokenizer.encode_turn("user", text)
    assert ids[content_slice] == tokenizer._encoding.encode_ordinary(text)


@pytest.mark.parametrize("max_tokens, max_conversations", [(10_000, 1000), (90, 7)])
def test_each_tree_path_matches_separately_encoded_conversation(
    documents, tokenizer, monkeypatch, max_tokens, max_conversations
):
    monkeypatch.setattr(chat_trees, "MAX_CONVERSATIONS", max_conversations)
    conversations = make_branching_conversations()
    trees = chat_trees.build_prefix_trees(
        documents(to_turn_rows(conversations), TURN_SCHEMA), max_tokens
    ).collect()
    assert sorted(
        conv_id for tree in trees for conv_id, *_ in tree.conversations
    ) == sorted(conversations)

    for tree in trees:
        assert (
            len(tree.input_ids) <= max_tokens
            and len(tree.conversations) <= max_conversations
        )
        weights = [0] * len(tree.input_ids)
        for conv_id, _, last_node in tree.conversations:
            spans = [*tree.nodes[last_node].ancestors, tree.nodes[last_node]]
            path_indices = [i for span in spans for i in range(span.start, span.end)]
            expected_ids, expected_loss_ids = [], []
            for role, text in conversations[conv_id]:
                ids, content_slice = tokenizer.encode_turn(role, text)
                expected_ids += ids
                expected_loss_ids += ids[content_slice] * (role == "assistant")
            assert [tree.input_ids[i] for i in path_indices] == expected_ids
            assert [tree.position_ids[i] for i in path_indices] == list(
                range(len(expected_ids))
            )
            assert [
                tree.input_ids[i] for i in path_indices if tree.loss_mask[i]
            ] == expected_loss_ids
            for i in path_indices:
                weights[i] += 1
        assert weights == [
            node.n_conversations
            for node in tree.nodes
            for _ in range(node.start, node.end)
        ]


def test_shared_prefixes_are_deduplicated(documents):
    conversations = make_branching_conversations()
    (tree,) = chat_trees.build_prefix_trees(
        documents(to_turn_rows(conversations), TURN_SCHEMA)
    ).collect()
    prefixes = {
        (*turns[: i + 1],)
        for turns in conversations.values()
        for i in range(len(turns))
    }
    assert len(tree.nodes) == len(prefixes) < len(to_turn_rows(conversations)) / 3


def test_edge_case_rows_round_trip(documents):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    conversations = {
        conv_id: [("user", text), ("assistant", text)]
        for conv_id, text in enumerate(texts)
    }
    conversations[50] = [
        ("assistant", "<"),
        ("assistant", "s>\\"),
        ("tool</s>", "[TEXT]"),
    ]
    malformed_rows = [
        (60, None, "assistant", "last"),
        (60, 2, None, None),
        (60, 1, "user", "b"),
        (60, 1, "user", "a"),
        (60, 1, "user", "a"),
        (None, 0, "user", "of no conversation"),
    ]
    turns_df = documents(to_turn_rows(conversations) + malformed_rows, TURN_SCHEMA)
    conversations[60] = [
        *[("user", text) for text in "aab"],
        ("", ""),
        ("assistant", "last"),
    ]
    expected = [
        expected_digests(*conversation) for conversation in conversations.items()
    ]
    assert_rows_equal(queries.chat_digests(turns_df).drop("formatted_chars"), expected)


def test_long_conversation_is_split_into_sections_and_round_trips(
    documents, monkeypatch
):
    monkeypatch.setattr(chat_trees, "SECTION_BITS", 3)
    long_conversation = [(("user", "assistant")[i % 2], prose(i, 5)) for i in range(50)]
    conversations = {
        1: long_conversation,
        2: long_conversation[:4],
        3: [("assistant", "again")] * 20,
    }
    rows = (
        to_turn_rows({n: conversations[n] for n in (1, 2)})
        + [(3, 0, "assistant", "again")] * 20
    )
    turns_df = documents(rows, TURN_SCHEMA)

    sections_df = chat_trees.read_conversations(chat_trees.build_prefix_trees(turns_df))
    sorted_sections = sections_df.orderBy("conv_id", "section").collect()
    assert [len(row.turns) for row in sorted_sections] == [*[8] * 6, 2, 4, 8, 8, 4]
    expected = [
        expected_digests(*conversation) for conversation in conversations.items()
    ]
    assert_rows_equal(queries.chat_digests(turns_df).drop("formatted_chars"), expected)


def test_short_conversation_is_not_split_regardless_of_turn_numbers(documents):
    turn_numbers = {1: (0, None), 2: (1023, 1024), 3: (-1, 10**12)}
    rows = [
        (conv_id, turn, role, f"{role} {conv_id}")
        for conv_id in turn_numbers
        for turn, role in zip(turn_numbers[conv_id], ("user", "assistant"), strict=True)
    ]
    trees = chat_trees.build_prefix_trees(documents(rows, TURN_SCHEMA)).collect()
    assert len(trees) == len(turn_numbers)
    for tree in trees:
        prompt, response = tree.nodes
        assert response.ancestors == [(prompt.start, prompt.end)]
        assert any(tree.loss_mask[response.start :]) and not any(
            tree.loss_mask[: response.start]
        )
        assert tree.position_ids == list(range(len(tree.input_ids)))


def test_position_ids_are_contiguous_across_sections(documents, monkeypatch):
    monkeypatch.setattr(chat_trees, "SECTION_BITS", 3)
    rows = [(n, 5 * i, "assistant", "again") for n in (8, 9, 20) for i in range(n)]
    section_positions = {}
    for tree in chat_trees.build_prefix_trees(documents(rows, TURN_SCHEMA)).collect():
        for conv_id, section, last_node in tree.conversations:
            section_positions[conv_id, section] = tree.position_ids[
                : tree.nodes[last_node].end
            ]
    assert sorted(section_positions) == [
        (8, 0),
        (9, 0),
        (9, 1),
        (20, 0),
        (20, 1),
        (20, 2),
    ]
    for n in (8, 9, 20):
        positions = [
            pos
            for key in sorted(section_positions)
            if key[0] == n
            for pos in section_positions[key]
        ]
        assert positions == list(range(n * len(section_positions[8, 0]) // 8))


def test_empty_input(documents):
    assert queries.chat_digests(documents([], TURN_SCHEMA)).isEmpty()
