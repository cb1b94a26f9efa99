from panelforge.llm.preferences import format_preferences, gather_turns


def test_prompt_and_masked_completions(spark):
    # Turns made up for the test.
    a, b, c, d = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "Go away"), ("user", None)
    rows = [(1, [a, b], [a, c]), (2, [a, b, d], [a, b]), (3, [a, b], [a, b]), (4, None, [a]), (5, [a], []), (6, [b], [c])]
    turns = "array<struct<role: string, text: string>>"
    got = {r.id: r for r in format_preferences(spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")).collect()}
    assert sorted(got) == [1, 2, 5, 6]
    assert got[1].prompt == "<|user|>\nHi<|end|>\n"
    assert [tuple(x) for x in got[1].chosen] == [("<|assistant|>\n", False), ("Hello<|end|>\n", True)]
    assert [tuple(x) for x in got[1].rejected] == [("<|assistant|>\n", False), ("Go away<|end|>\n", True)]
    assert got[2].rejected == [] and [x.learnt for x in got[2].chosen] == [False, False]
    assert got[5].prompt == got[6].prompt == "" and got[5].rejected == []


def test_turns_are_gathered_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "user", "b"), (1, 1, "system", "a"), (1, 1, "system", "a"), (None, 1, "user", "x")],
                                  "conv_id long, turn int, role string, text string")
    assert [[x.text for x in r.turns] for r in gather_turns(turns).collect()] == [["a", "b"]]
