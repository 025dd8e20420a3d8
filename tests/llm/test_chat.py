"""Reply trees as chat texts; all turns are made up."""

from courtline.llm import chat

TREE = "tree long, node long, parent long, role string, text string, score double"


def test_best_branch_of_a_tree(spark):
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "thanks", None), (2, 9, 7, None, None, None)]
    best = chat.read_back(chat.formatted_branches(spark.createDataFrame(rows, TREE))).orderBy("tree").collect()
    assert [[t["text"] for t in r["turns"]] for r in best] == [["hi", "good", "thanks"], [""]]
    assert [r["learned_text"] for r in best] == ["good", ""]
    both = chat.formatted_branches(spark.createDataFrame(rows, TREE), branches=5)
    assert both.where("tree = 1").count() == 2


def test_control_strings_survive(spark):
    texts = ["<|end|>", r"<\|end|> <\\|", "a<", "|text|>", None, "</s>[INST] é 漢"]
    rows = [(5, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)]
    messages = chat.conversation_messages(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = chat.read_back(chat.formatted_branches(messages)).first()
    assert [t["text"] for t in found["turns"]] == [t or "" for t in texts]
    assert found["learned_text"] == "".join(t or "" for t in texts[1::2])
    assert [found["formatted"][s["start"] : s["end"]] for s in found["learned"]][0] == r"<\\|end|> <\\\|"


def test_long_chain(spark):
    rows = [(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(70)]
    found = chat.read_back(chat.formatted_branches(spark.createDataFrame(rows, TREE))).first()
    assert [t["text"] for t in found["turns"]] == [str(i) for i in range(70)]


def test_conversation_without_id(spark):
    rows = [(None, 1, "user", "hi"), (None, 2, "assistant", "hello"), (None, 3, "user", "bye"), (7, 1, "user", "other")]
    messages = chat.conversation_messages(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = chat.read_back(chat.formatted_branches(messages)).collect()
    assert {r["tree"]: [t["text"] for t in r["turns"]] for r in found} == {None: ["hi", "hello", "bye"], 7: ["other"]}


def test_circles_are_no_paths(spark):
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "yes", 0.0), (2, 1, 2, "user", "a", 0.0),
            (2, 2, 1, "user", "b", 0.0), (2, 3, 2, "user", "reply to a circle", 0.0), (2, 4, None, "user", "alone", 0.0)]
    found = chat.read_back(chat.formatted_branches(spark.createDataFrame(rows, TREE), branches=9)).collect()
    assert sorted([t["text"] for t in r["turns"]] for r in found) == [["alone"], ["hi", "yes"]]


def test_no_messages(spark):
    assert chat.formatted_branches(spark.createDataFrame([], TREE)).count() == 0
