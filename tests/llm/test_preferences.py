"""Test prompts, completions and loss masks by decoding them. All conversations are synthetic."""

from starloom.llm.preferences import format_preferences
from tests.llm.corpus import collect_by_id, make_df, generate_text

TURNS_DDL = "conv_id long, turn long, role string, text string"
END = "<|endoftext|>"


def make_conversation(conv_id, *texts):
    return [
        (conv_id, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)
    ]


def render_turns(turns):
    return "".join(f"<|{role}|>\n{text}{END}" for _, _, role, text in turns)


def make_preference_examples(spark, chosen, rejected, ddl=TURNS_DDL, **options):
    input_dfs = make_df(spark, chosen, ddl), make_df(spark, rejected, ddl)
    return format_preferences(*input_dfs, "byte_bpe_50k.json", **options)


def test_prompt_is_common_prefix_and_loss_mask_selects_assistant_tokens(
    spark, byte_tokenizer
):
    chosen = make_conversation(
        1, "Hi", "Hello", "2+2?", "It is 4.", "Thanks", "De rien 😀"
    )
    rejected = make_conversation(1, "Hi", "Hello", "2+2?", "It is 5.", "Thanks")
    (row,) = make_preference_examples(spark, chosen, rejected).collect()

    def decode(ids):
        return byte_tokenizer.decode(ids, skip_special_tokens=False)

    assert (row.prompt_turns, row.trainable) == (3, True)
    assert decode(row.prompt_ids) == row.prompt == render_turns(chosen[:3])
    assert decode(row.chosen_ids) == row.chosen == render_turns(chosen[3:])
    assert decode(row.rejected_ids) == row.rejected == render_turns(rejected[3:])
    responses = {
        "chosen": f"It is 4.{END}De rien 😀{END}",
        "rejected": f"It is 5.{END}",
    }
    for side, expected in responses.items():
        pairs = zip(row[f"{side}_ids"], row[f"{side}_mask"], strict=True)
        assert decode([token for token, mask in pairs if mask]) == expected


def test_handles_edge_case_conversations(spark):
    malformed = [(5, None, None, None), *((5, 0, "user", text) for text in "baa")]
    long_text = generate_text(1, 3000) * 120
    chosen = (
        make_conversation(1, "q", "a")
        + make_conversation(2, "q", "a")
        + make_conversation(3, "q", "a")
    )
    chosen += make_conversation(4, "q", f"a{END}b") + malformed
    rejected = (
        make_conversation(1, "q", "a")
        + make_conversation(3, "q")
        + make_conversation(4, "q", long_text)
        + malformed[:3]
    )
    sides = ([(*turn, 1, 2) for turn in side] for side in (chosen, rejected))
    actual = collect_by_id(
        make_preference_examples(spark, *sides, f"{TURNS_DDL}, page int, chosen int"),
        "conv_id",
    )
    summaries = {
        conv_id: (row.prompt_turns, bool(row.chosen), bool(row.rejected), row.trainable)
        for conv_id, row in actual.items()
    }
    assert summaries == {
        1: (2, False, False, False),
        2: (0, True, False, False),
        3: (1, True, False, False),
        4: (1, True, True, True),
        5: (3, False, False, False),
    }
    assert actual[5].prompt == f"<|unknown|>\n{END}<|user|>\na{END}<|user|>\nb{END}"
    assert actual[4].chosen_ids.count(actual[4].chosen_ids[-1]) == 1
    assert actual[4].rejected == f"<|assistant|>\n{long_text}{END}"


def test_turns_with_null_conv_id_are_not_grouped(spark):
    turns = make_conversation(None, "q", "a")
    actual = make_preference_examples(spark, turns, turns).collect()
    assert {row.prompt for row in actual} == {render_turns([turn]) for turn in turns}


def test_pages_concatenate_to_full_conversation(spark):
    chosen = make_conversation(1, *map(str, range(50)))
    rejected = [(*turn[:3], "no") if turn[1] == 19 else turn for turn in chosen]
    pages = (
        make_preference_examples(spark, chosen, rejected, page_turns=8)
        .orderBy("page")
        .collect()
    )
    concatenated = [
        "".join(page[column] for page in pages)
        for column in ("prompt", "chosen", "rejected")
    ]
    assert len(pages) == 7
    assert concatenated == [
        render_turns(chosen[:19]),
        render_turns(chosen[19:]),
        render_turns(rejected[19:]),
    ]


def test_every_page_has_conversation_level_metadata(spark):
    chosen = [
        turn
        for conv_id in (1, 2, 3)
        for turn in make_conversation(conv_id, *map(str, range(30)))
    ]
    rejected = [
        (*turn[:3], "no") if turn[:2] == (1, 19) else turn for turn in chosen[:-14]
    ]
    rows = (
        make_preference_examples(spark, chosen, rejected, page_turns=8)
        .orderBy("page")
        .collect()
    )
    assert "".join(row.prompt for row in rows if row.trainable) == render_turns(
        chosen[:19]
    )
    metadata = [
        (row.conv_id, row.pages, row.prompt_turns, row.trainable) for row in rows
    ]
    expected = [(1, 4, 19, True), (2, 4, 30, False), (3, 4, 16, False)]
    assert sorted(metadata) == sorted(expected * 4)


def test_paginates_by_rank_not_turn_number(spark):
    def renumber_turns(turns, step):
        return [(conv_id, i * step, role, text) for conv_id, i, role, text in turns]

    chosen = make_conversation(1, "q", "a", "r", "yes")
    rejected = make_conversation(1, "q", "a", "r", "no")
    tied_turns = [(2, 0, "user", str(i)) for i in range(10)]
    sides = (
        renumber_turns(chosen, 5000) + tied_turns,
        renumber_turns(rejected, 3) + tied_turns,
    )
    sparse_page, *tied_pages = (
        make_preference_examples(spark, *sides, page_turns=8)
        .orderBy("conv_id", "page")
        .collect()
    )
    parts = sparse_page.prompt, sparse_page.chosen, sparse_page.rejected
    assert parts == (
        render_turns(chosen[:3]),
        render_turns(chosen[3:]),
        render_turns(rejected[3:]),
    )
    assert (sparse_page.pages, sparse_page.prompt_turns, sparse_page.trainable) == (
        1,
        3,
        True,
    )
    assert [row.prompt for row in tied_pages] == [
        render_turns(tied_turns[:8]),
        render_turns(tied_turns[8:]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert make_preference_examples(spark, [], []).collect() == []
