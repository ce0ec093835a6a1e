"""Formatted conversations read back exactly. All turns are made up for the test."""

import hashlib

from loanbook.llm.chat import conversation_digests, escaped, formatted_turns, unescaped


def test_control_strings_in_texts_are_escaped_reversibly():
    for text in ("<|end|>", "<\\|end|>", "<\\\\|turn|>user<|text|>", "a < | b", "<<||>>", "\\"):
        assert unescaped(escaped(text)) == text and "<|" not in escaped(text)


def test_digests_are_those_of_the_turns(spark):
    turns = {1: [("user", "hi <|end|>"), ("assistant", "é <|turn|>user<|text|>"), ("assistant", None)], 2: [(None, "")], None: [("assistant", "x" * 100_000)]}
    rows = [(c, n, role, text) for c, t in turns.items() for n, (role, text) in enumerate(t)]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == set(turns)
    for conv, own in turns.items():
        said = "".join(text or "" for role, text in own if role == "assistant")
        every = "".join(f"{role or ''}\n{text or ''}\n" for role, text in own)
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(said))
        assert r.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_parts_become_placeholders_and_attachments(spark):
    kind = ("conv_id long, turn int, role string, parts array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>")
    parts = [("text", "look: ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), None,
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, None, None, None, None, 2), ("video", None, "c", None, None, None, None)]
    rows = formatted_turns(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], kind)).orderBy("position").collect()
    assert rows[0].formatted == "<|turn|>user<|text|>look: <|image:0|><|audio:1|><|document:2|><|other:3|><|end|>"
    assert [tuple(a) for a in rows[0].attachments] == [(0, "image", "a.png", 3), (1, "audio", "b.wav", 38), (2, "document", None, 2048), (3, "other", "c", 0)]
    assert rows[1].loss_start == rows[1].loss_end and rows[1].attachments == []
