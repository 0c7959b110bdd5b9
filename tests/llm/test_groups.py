"""Operators that compare documents, lines or messages with each other."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessera.llm.chat import conversation_digests, format_conversations, read_conversations, reply_branches
from tessera.llm.components import connected_components
from tessera.llm.files import stored
from tessera.llm.line_dedup import (SHINGLE, SIMILAR, STEP_CHARS, _candidates, line_sketches, may_be_similar,
                                    remove_repeated_lines, runs, shingles, signatures, similarity)
from tessera.llm.repeats import BLOCK_KEY, deal, entries, joined, remove_repeats, run_hashes, settle_blocks, settle_windows
from tessera.llm.simhash import fingerprints, near_duplicates, probed
from tests.llm.test_texts import table


def groups_of(n: int, linked) -> list[int]:
    """The smallest member reachable from each of ``n`` members, by comparing all pairs."""
    of = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((of[i], of[j]))
                of = [a if x == b else x for x in of]
    return of


def made_up_texts() -> list[str | None]:
    """Random texts, copies, and copies with one word changed."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 8))) for _ in range(400)]
    rows: list[str | None] = [None, "", "one", "one", "a b c"]
    for _ in range(25):
        text = [pick.choice(words) + pick.choice(["", "", "", "\n"]) for _ in range(pick.randint(60, 160))]
        rows.append(" ".join(text))
        for _ in range(pick.randint(0, 4)):
            text[pick.randrange(len(text))] = pick.choice(words)
            rows.append(" ".join(text))
    return rows + rows[-6:]


def test_components(spark):
    pick = random.Random(1)
    pairs = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(5, 5)] + [
        (pick.randint(300, 400), pick.randint(300, 400)) for _ in range(60)]
    nodes = sorted({x for p in pairs for x in p if p[0] != p[1]})
    links = {frozenset(p) for p in pairs}
    want = groups_of(len(nodes), lambda i, j: frozenset((nodes[i], nodes[j])) in links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: nodes[w] for n, w in zip(nodes, want)}


def test_near_duplicates_equal_all_pairs(spark):
    rows = made_up_texts()
    prints = fingerprints([(t or "").encode() for t in rows])
    want = groups_of(len(rows), lambda i, j: np.bitwise_count(prints[i] ^ prints[j]) <= 4)
    got = near_duplicates(table(spark, rows)).orderBy("doc_id").collect()
    assert [(r.fingerprint, r.component_id) for r in got] == [(f"{p:016x}", w) for p, w in zip(prints.tolist(), want)]
    assert near_duplicates(table(spark, [])).count() == 0


def test_the_keys_of_fingerprints_are_not_broadcast(spark, capsys):
    prints = stored(spark.range(1000).select(F.xxhash64("id").alias("fp")))
    heads = stored(spark.range(100_000).select(F.col("id").alias("key"), F.xxhash64("id").alias("b"), F.lit(1).alias("n")))
    probed(prints, heads, 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_equal_counting_every_bit():
    def count(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
        phrases = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in phrases]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = [t or "" for t in made_up_texts()] + ["A b", "É\x85x Y  z\x0bQ", "a b c d " * 50]
    assert [int(x) % 2**64 for x in fingerprints([t.encode() for t in rows])] == [count(t) for t in rows]


def test_one_line_of_each_group_stays(spark):
    rows = made_up_texts()
    lines = [(k, n, x) for k, t in enumerate(rows) for n, x in enumerate((t or "").split("\n")) if len(x) >= SHINGLE]
    sets = [shingles(x) for _, _, x in lines]
    want = groups_of(len(lines), lambda i, j: lines[i][2] == lines[j][2] or similarity(sets[i], sets[j]) >= 0.85)
    gone = {lines[i][:2] for i, w in enumerate(want) if i != w}
    got = remove_repeated_lines(table(spark, rows)).orderBy("doc_id").collect()
    for k, (row, text) in enumerate(zip(got, rows, strict=True)):
        kept = None if text is None else text.split("\n")
        # What is at least 0.85 alike goes; between 0.8 and 0.85 a signature may miss a pair.
        assert (row.text is None) == (kept is None)
        if kept is not None:
            assert set(row.text.split("\n")) <= {x for n, x in enumerate(kept) if (k, n) not in gone} | {""}
    # A line that is the first of all lines reachable over similarities of 0.8 stays.
    first = groups_of(len(lines), lambda i, j: lines[i][2] == lines[j][2] or similarity(sets[i], sets[j]) >= SIMILAR)
    for i, w in enumerate(first):
        if i == w:
            assert lines[i][2] in got[lines[i][0]].text.split("\n")
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_short_lines_go_if_they_equal_an_earlier_one(spark):
    rows = ["Les.\n\nUn.\nLes.", "Un.\n \n\nLes\nLes.", "Les."]
    got = remove_repeated_lines(table(spark, rows)).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in got] == [("Les.\n\nUn.", 1), (" \n\nLes", 2), ("", 1)]


def test_repeated_passages_go_from_later_documents(spark):
    rows = made_up_texts()
    first: dict[tuple, int] = {}
    want = {}
    for k, text in enumerate(rows):
        words, gone = (text or "").split(), set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), k) < k:
                gone.update(range(i, i + 50))
        if gone:
            want[k] = (len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert {r.doc_id: (r.n_removed, r.kept) for r in remove_repeats(table(spark, rows)).collect()} == want
    assert remove_repeats(table(spark, [])).count() == 0


def test_a_passage_of_most_documents_is_looked_up_a_few_times_per_batch():
    pick = random.Random(8)
    passage = [pick.getrandbits(64) for _ in range(60)]
    runs, places = [], []
    for i in range(300):  # made-up documents, two thirds of which have the passage, at any place
        words = [pick.getrandbits(64) for _ in range(pick.randint(30, 90))]
        at = pick.randrange(len(words))
        words[at:at] = passage if i % 3 else []
        runs.append(run_hashes(np.array(words, np.uint64), 25, 3))
        places.append(np.arange(len(runs[-1])))
    common = run_hashes(np.array(passage, np.uint64), 25, 3)
    keys, docs = np.concatenate(runs), np.repeat(np.arange(300), [len(r) for r in runs])
    assert all((keys == c).sum() == 200 for c in common)
    for settle, most in ((settle_blocks, 3), (settle_windows, 1)):
        found, asked = settle(keys, docs, np.concatenate(places))
        assert all(1 <= (keys[asked] == c).sum() <= most for c in common)
        assert set(keys[found]) <= set(common) and set(keys[asked]) == set(keys)


def test_blocks_are_dealt_with_short_keys():
    keys, docs = np.arange(1000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.arange(1000) // 7
    dealt = deal(keys, 3, keys, docs, np.arange(1000), BLOCK_KEY)
    assert sum(map(len, dealt["keys"].to_pylist())) == 5 * 1000
    got, of, at = joined(entries(dealt))
    assert sorted(at.tolist()) == list(range(1000)) and (of == docs[at]).all()
    assert (got == keys[at] & np.uint64(2**40 - 1)).all()


def test_repeats_within_and_across_batches(spark):
    # Made-up texts: copies, copies from some word on, and copies of parts, in one batch and in many.
    pick = random.Random(9)
    base = [f"w{i}" for i in range(140)]
    rows = [" ".join([f"x{pick.random()}" for _ in range(pick.randint(0, 30))] + base[pick.randint(0, 60):pick.randint(80, 140)])
            for _ in range(60)] + [" ".join(base)] * 20
    want, seen = {}, set()
    for k, text in enumerate(rows):
        words = text.split()
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        if gone:
            want[k] = len(gone)
    for parts in (1, 7, 40):
        got = remove_repeats(table(spark, rows).repartition(parts))
        assert {r.doc_id: r.n_removed for r in got.collect()} == want


def best_paths(messages, keep):
    """The ``keep`` best root-to-leaf paths of each tree, by following every message up to its root."""
    for tree in {m[0] for m in messages}:
        nodes = {m[1]: m for m in messages if m[0] == tree}
        answered, paths = {m[2] for m in nodes.values()}, []
        for leaf in nodes.keys() - answered:
            path = [nodes[leaf]]
            while path[0][2] in nodes:
                path.insert(0, nodes[path[0][2]])
            paths.append((-sum(m[5] or 0 for m in path), leaf, [(m[3], m[4] or "") for m in path]))
        yield from (((tree, rank), turns) for rank, (_, _, turns) in enumerate(sorted(paths)[:keep], 1))


def test_branches_equal_following_every_message(spark):
    pick = random.Random(4)
    texts = ["", None, "ok", "<|end|>", "\\<|text|>\n", "<\\|turn|>", "é漢"]  # made-up turns with control strings
    messages = [(tree, i, pick.choice([None, *range(i)]) if i else None, pick.choice(["user", "assistant"]),
                 pick.choice(texts), pick.choice([None, 0.5, 1.0, 2.0])) for tree in range(12) for i in range(pick.randint(1, 25))]
    rows = spark.createDataFrame(messages, "tree long, id long, parent long, role string, text string, score double")
    got = read_conversations(format_conversations(reply_branches(rows, keep=3))).collect()
    wanted = dict(best_paths(messages, 3))
    assert {(r.tree, r.branch): [tuple(t) for t in r.turns] for r in got} == wanted
    for r in got:
        assert r.learned == [text for role, text in wanted[r.tree, r.branch] if role == "assistant"]


def test_best_branch_of_a_reply_tree(spark):
    # A made-up thread: two answers to one question, one of them continued.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 5.0), (1, 3, 1, "assistant", "b", 1.0),
            (1, 4, 3, "user", "c <|end|> \\ <\\|", 1.0), (1, 4, 3, "user", "c <|end|> \\ <\\|", 1.0),
            (2, 7, 99, None, None, None), (3, 1, 2, "user", "x", 1.0), (3, 2, 1, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    got = {(r.tree, r.branch): r for r in read_conversations(format_conversations(reply_branches(messages, keep=2))).collect()}
    assert [tuple(t) for t in got[1, 1].turns] == [("user", "q"), ("assistant", "a")]
    assert [tuple(t) for t in got[1, 2].turns] == [("user", "q"), ("assistant", "b"), ("user", "c <|end|> \\ <\\|")]
    assert got[1, 2].learned == ["b"] and [tuple(t) for t in got[2, 1].turns] == [("", "")]
    assert set(got) == {(1, 1), (1, 2), (2, 1)}


def test_conversation_digests(spark):
    # Made-up turns with control strings, in no order.
    rows = [(1, 1, "assistant", "</s>[INST] ok <|turn|>"), (1, 0, "user", None), (2, 0, "assistant", "é"), (2, 0, "assistant", "é")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "user\n\nassistant\n</s>[INST] ok <|turn|>\n"
    assert (got[1].n_turns, got[1].loss_chars, got[1].turns_sha256) == (2, 22, hashlib.sha256(said.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_sha256) == (2, hashlib.sha256("éé".encode()).hexdigest())


def test_sketches_rule_out_no_similar_lines(spark):
    rng = random.Random(5)
    base = "".join(rng.choice("abcdefgh ") for _ in range(300))
    lines = ["aaaaaaaa", "a" * 50, "é" * 9, base]
    for changes in range(1, 14):  # made-up copies with more and more changed letters
        line = list(base)
        for at in rng.sample(range(300), changes):
            line[at] = "x"
        lines.append("".join(line))
    known = line_sketches(spark.createDataFrame(list(enumerate(lines)), "line long, text string"))
    a, b = (known.toDF(*[f"{c}_{side}" for c in known.columns]) for side in "ab")
    pairs = a.join(b, F.col("line_a") < F.col("line_b")).select("line_a", "line_b", may_be_similar(
        F.col("n_a"), F.col("sketch_a"), F.col("n_b"), F.col("sketch_b")).alias("maybe")).collect()
    similar = {(i, j): similarity(shingles(lines[i]), shingles(lines[j])) >= SIMILAR for i, j, _ in pairs}
    assert any(similar.values()) and not all(maybe for _, _, maybe in pairs)
    assert all(maybe for i, j, maybe in pairs if similar[i, j])


def test_java_compiles_the_comparison_of_sketches(spark, capsys):
    # Java interprets methods of more than 8000 bytes of code, which takes fifty times as long.
    known = line_sketches(spark.createDataFrame([(i, f"made-up line {i}") for i in range(20)], "line long, text string"))
    rows = stored(known.select((F.col("line") % 3).alias("band"), "line", F.col("line").alias("of"), "n", "sketch"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        _candidates(rows, rows, F.col("line_a") > F.col("line_b")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_lines_are_hashed_in_small_runs():
    lines = ["a" * 9, "b" * 2 * STEP_CHARS, *[f"made-up line {i}" for i in range(3 * STEP_CHARS // 10)], "c" * 8]
    pieces = list(runs(lines))
    assert [line for piece in pieces for line in piece] == lines
    assert all(len(piece) == 1 or sum(map(len, piece)) <= STEP_CHARS for piece in pieces)
    assert np.array_equal(np.concatenate([signatures(piece) for piece in pieces]), signatures(lines))
    assert list(runs([])) == []
