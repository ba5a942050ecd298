"""Prompts and completions of made-up conversations."""

from tidepool.llm.preferences import format_preferences, preference_pairs


def test_common_prefix(spark):
    """The chat turns are invented for this test."""
    ask, good, bad = ("user", "Hi"), ("assistant", "Hello"), ("assistant", None)
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [good]), (4, [ask], [ask, good, ask])]
    turns = "array<struct<role string, text string>>"
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    user, reply = "<|user|>\nHi\n", "<|assistant|>\nHello\n"
    assert (got[1].prompt, got[1].chosen, got[1].rejected) == (user, [(reply, True)], [("<|assistant|>\n\n", True)])
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == (user, [], [])
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", [], [(reply, True)])
    assert (got[4].prompt, got[4].chosen, got[4].rejected) == (user, [], [(reply, True), (user, False)])


def test_pairs_from_conversations(spark):
    """Every conversation keeps its own turns up to the last reply; the chat turns are invented for this test."""
    rows = [(i, t, "assistant" if t % 2 else "user", f"{i}:{t}") for i in range(-3, 9) for t in range(2 * (i % 3) + 2)]
    rows += [(20, 0, "user", "no reply"), (None, 0, "user", "x"), (None, 1, "assistant", "y"), (21, None, None, None)]
    pairs = preference_pairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS other"))
    got = {r.pair_id: r for r in format_preferences(pairs).collect()}
    assert sorted(got) == list(range(-3, 9))
    taken = []
    for i, r in got.items():
        own = [(role, text) for c, _, role, text in rows if c == i]
        assert r.prompt == "".join(f"<|{role}|>\n{text}\n" for role, text in own[:-1])
        assert r.chosen == [(f"<|assistant|>\n{own[-1][1]}\n", True)]
        assert len(r.rejected) == 1 and r.rejected[0].trained and r.rejected != r.chosen
        taken.append(r.rejected[0].text)
    assert len(set(taken)) == len(got)
