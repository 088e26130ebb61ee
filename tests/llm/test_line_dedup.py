from __future__ import annotations

import re
from pathlib import Path

import numpy as np

from switchboard.llm.line_dedup import delete_repeated_blocks
from switchboard.session import ensure_checkpoint_dir
from tests.llm.conftest import prose


def test_shared_passage_stays_in_the_earliest_document_only(spark):
    passage, short = prose(1, 63), prose(2, 18)
    rows = [(i, f"{prose(10 + i, 45)}{passage}{short}{prose(50 + i, 45)}" if i % 2 else f"{prose(10 + i, 45)}{short}") for i in range(40)]
    rows += [(100, rows[1][1]), (101, None), (102, "")]
    got = {r["doc_id"]: r for r in delete_repeated_blocks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(got) == len(rows)
    for i, text in rows[:40]:
        later = i % 2 and i > 1
        assert got[i]["deleted_words"] == (81 if later else 0)
        assert got[i]["text"] == (f"{prose(10 + i, 45)}{prose(50 + i, 45)}" if later else text)
    assert got[100]["text"] == "" and got[101]["text"] is None and got[102]["text"] == ""


def test_passages_within_sentences_go_from_51_words_on(spark):
    # Sentences of 70 words, so that none is shared whole.
    source = prose(1, 280, per_line=70).split()
    texts = [" ".join(source)]
    texts += [f"{prose(10 + n, 30, 99)} {' '.join(source[35 : 35 + n])} {prose(90 + n, 30, 99)}" for n in (50, 51, 60, 120)]
    got = {r["doc_id"]: r for r in delete_repeated_blocks(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")).collect()}
    assert [got[i]["deleted_words"] for i in range(5)] == [0, 0, 51, 60, 120]
    assert got[0]["text"] == texts[0] and got[1]["text"] == texts[1]
    assert got[3]["text"] == f"{prose(70, 30, 99)} {prose(150, 30, 99)}"


def test_shorter_passages_go_if_they_are_whole_lines(spark):
    line = f"{prose(1, 45, 99)}. "
    rows = [(0, f"{prose(2, 30, 30)}{line}{prose(3, 30, 30)}"), (1, f"{prose(4, 30, 30)}{line}{prose(5, 30, 30)}"), (2, f"{prose(6, 30, 99)} {line}")]
    got = {r["doc_id"]: r for r in delete_repeated_blocks(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (got[1]["text"], got[1]["deleted_words"]) == (f"{prose(4, 30, 30)}{prose(5, 30, 30)}", 45)
    assert got[2]["text"] == rows[2][1]  # only the end of its line is shared


def test_copies_with_repeated_sentences_go_whole(spark):
    lines = [prose(1 if i in (0, 3, 6) else 10 + i, 12, 12) for i in range(9)]
    text = "".join(lines)
    rows = [(0, text), (1, text), (2, prose(1, 12, 12) + prose(5, 60, 12) + text), (3, lines[0] * 9), (4, lines[0] * 7)]
    got = {r["doc_id"]: r["text"] for r in delete_repeated_blocks(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {0: text, 1: "", 2: prose(1, 12, 12) + prose(5, 60, 12), 3: lines[0] * 9, 4: ""}


def test_passages_in_another_order_all_go(spark):
    one, two, three = (prose(i, 63) for i in (1, 2, 3))
    rows = [(0, one + prose(4, 45) + two + prose(5, 45) + three), (1, three + prose(6, 45) + two + prose(7, 45) + one)]
    got = {r["doc_id"]: r for r in delete_repeated_blocks(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[0]["text"] == rows[0][1]
    assert (got[1]["text"], got[1]["deleted_words"]) == (prose(6, 45) + prose(7, 45), 189)


def test_deleted_words_equal_a_search_of_all_windows(spark):
    rng = np.random.default_rng(3)
    pool = [rng.integers(0, 400, 300).astype(str).tolist() for _ in range(6)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.integers(1, 7)):
            start, length = rng.integers(0, 200), rng.integers(5, 100)
            words += pool[rng.integers(6)][start : start + length] if rng.random() < 0.7 else rng.integers(0, 400, length).astype(str).tolist()
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string").repartition(4)
    got = {r["doc_id"]: r["text"].split() for r in delete_repeated_blocks(docs).collect()}
    earlier = set()
    for i, words in enumerate(texts):
        windows = [tuple(words[at : at + 40]) for at in range(len(words) - 39)]
        known = "".join("x" if w in earlier else " " for w in windows)
        gone = set()
        for run in re.finditer("x+", known):
            if run.end() - run.start() + 39 > 50 or len(run[0]) + 39 == len(words):
                gone.update(range(run.start(), run.end() + 39))
        assert got[i] == [w for at, w in enumerate(words) if at not in gone]
        earlier.update(windows)


def test_odd_rows(odd_documents, no_documents):
    before, after = odd_documents.collect(), delete_repeated_blocks(odd_documents).collect()
    assert len(after) == len(before) and set(odd_documents.columns) < set(after[0].asDict())
    left = {r["doc_id"]: r["text"] for r in after}
    assert left[103] == prose(3, 41) or left[3] == prose(3, 41)
    assert left[104] == ""  # a copy of an earlier one
    assert {r["text"] for r in after if r["doc_id"] == 5} == {prose(5, 55)}  # repeated rows stay alike
    assert delete_repeated_blocks(no_documents).collect() == []


def test_work_tables_go_once_they_are_used(spark):
    def folders():
        base = Path(ensure_checkpoint_dir(spark).removeprefix("file:")) / "switchboard"
        return {p for name in ("stretches", "repeated-keys", "shared-stretches") for p in (base / name).glob("*")}

    before = folders()
    rows = [(i, prose(i % 3, 80)) for i in range(6)]
    made = delete_repeated_blocks(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r["text"] == "" for r in made] == [False] * 3 + [True] * 3
    assert folders() == before
