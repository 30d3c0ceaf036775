"""All conversations in these tests are synthetic."""

import random
from collections import defaultdict

from cohortlake.llm import queries
from cohortlake.llm.chats import ChatTemplate, format_chats, find_maximal_conversations
from tests.llm import corpus
from tests.llm.corpus import collect_by_id

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
PLAIN_TEMPLATE = ChatTemplate("[", "] ", "\n", reserved=())


def maximal_by_brute_force(conversations):
    proper_prefixes = {
        turns[:length]
        for turns in conversations.values()
        for length in range(len(turns))
    }
    ids_by_turns = defaultdict(list)
    for conv_id, turns in conversations.items():
        ids_by_turns[turns].append(conv_id)
    return {
        min(ids): (turns, len(ids))
        for turns, ids in ids_by_turns.items()
        if turns not in proper_prefixes
    }


def test_prefix_and_duplicate_removal_matches_brute_force(spark):
    rng = random.Random(1)
    conversations = {
        conv_id: tuple(
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(1, 4))
        )
        for conv_id in range(200)
    }
    rows = [
        (conv_id, conv_id + 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    result = find_maximal_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = maximal_by_brute_force(conversations)
    assert set(map(tuple, result)) == {
        (conv_id, len(turns), n_copies)
        for conv_id, (turns, n_copies) in expected.items()
    }


def test_loss_spans_cover_assistant_turns_and_special_tokens_are_escaped(spark):
    rows = [
        (1, 0, " User ", "Hi 😀<|im_end|>"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "Bye"),
        (1, 3, "assistant", "So long"),
    ]
    (chat,) = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    expected_prefix = (
        "<|im_start|>user\nHi 😀< |im_end|><|im_end|>\n<|im_start|>assistant\n"
    )
    assert chat.text.startswith(expected_prefix)
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Hello<|im_end|>\n",
        "So long<|im_end|>\n",
    ]


def test_handles_edge_case_turns(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 2, "user", long_text),
        (1, 2, "user", long_text),
        (None, 0, "user", ""),
        *(
            (conv_id, 0, "user", text)
            for conv_id, texts in ((2, "ab"), (3, "ba"))
            for text in texts
        ),
    ]
    turns = corpus.with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
    result = collect_by_id(format_chats(turns, PLAIN_TEMPLATE), "conv_id")
    assert set(result) == {1, 2, None} and (result[2].n_turns, result[2].n_copies) == (
        2,
        2,
    )
    assert result[1].text == f"[user] {long_text}\n[unknown] \n[user] last\n"
    assert result[None].text == "[user] \n"
    assert format_chats(turns.limit(0)).collect() == []


def test_long_conversation_is_hashed_in_slices_and_rendered_in_parts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (conv_id, i, "user", str(i))
        for conv_id, n_turns in ((1, 999), (2, 2_500))
        for i in range(n_turns)
    ]
    parts = (
        format_chats(spark.createDataFrame(rows, SCHEMA), PLAIN_TEMPLATE)
        .orderBy("part")
        .collect()
    )
    assert [(row.conv_id, row.n_turns) for row in parts] == [
        (2, 1_024),
        (2, 1_024),
        (2, 452),
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"[user] {i}\n" for i in range(2_500)
    )


def test_query_renders_every_maximal_conversation(spark):
    conversations = defaultdict(tuple)
    rows = corpus.query_sample_data(
        "SELECT conv_id, role, text FROM conversations ORDER BY turn"
    )
    for conv_id, *turn in rows:
        conversations[conv_id] += (tuple(turn),)
    result = queries.chat_transcripts(spark, corpus.sample_folder()).collect()
    assert {row.conv_id: row.text for row in result} == {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, (turns, _) in maximal_by_brute_force(conversations).items()
    }
