"""Operators on single texts: encoding, token files, archives, licences, quality counts, test items."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import decode_ids, encode_texts
from tessera.llm.decontamination import _closest, _places, decontaminate, find_test_items
from tessera.llm.files import new_folder
from tessera.llm.licenses import NoticeIndex, scan_licenses, words_of
from tessera.llm.license_notices import NOTICES
from tessera.llm.quality import likelihood_ratios, lowest_trusted_score, mark_trusted, quality_rules, scores_by_others, trusted_documents
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.texts import worker_memory
from tessera.llm.token_format import pack_block, unpack_block
from tessera.llm.warc import read_archives, write_archives

# Made-up texts with odd white space, control characters, special tokens and long runs.
ODD = [None, "", " ", "  a  b\n\n c \t", "a\x1cb\x1d !\x1c", "<|endoftext|>x<|endoftext|> <|endoftext", "DON'T we'll x' s",
       "a" * 3000, "!" * 700, "日本語　テスト  x\x85y", "é é ́ 🙂🙂‍♂️ 12345 ٣٤ ΣΑΣ", "\r\n\r\n x", "\x00\x00 a\x00", "a b c", "a b c"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, more=""):
    """Documents 0, 1, ... with a column whose name operators use too."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string" + more)


def texts():
    pick = random.Random(3)
    return ODD + ["".join(pick.choice(" \n\tab'sté1!  漢🙂<|>") for _ in range(40)) for _ in range(200)]


def test_bpe_equals_the_library_and_round_trips(spark):
    name, rows = file("byte_bpe_50k.json"), texts()
    got = {r.doc_id: r for r in decode_ids(encode_texts(table(spark, rows), name), name).collect()}
    wanted = Tokenizer.from_file(name).encode_batch([t or "" for t in rows], add_special_tokens=False)
    for i, (text, ids) in enumerate(zip(rows, wanted)):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids.ids
        assert got[i].decoded == (text or "")
    assert encode_texts(table(spark, []), name).count() == 0


@pytest.mark.parametrize("ids", [[7], [0, 2**32 - 1], [5] * 4096, list(range(4000)) + [2**31]])
def test_token_block_round_trip(ids):
    assert unpack_block(pack_block(np.array(ids, "<u4"))).tolist() == ids


def test_token_files_hold_the_library_ids_in_document_order(spark):
    name, rows = file("word_bpe_49k.json"), texts()
    got = read_token_files(write_token_files(table(spark, rows), new_folder(spark, "t"), name, end_id=1)).orderBy("doc_id").collect()
    start = 0
    wanted = Tokenizer.from_file(name).encode_batch([t or "" for t in rows], add_special_tokens=False)
    for i, (row, ids) in enumerate(zip(got, wanted, strict=True)):
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (i, start, ids.ids + [1])
        start += len(ids.ids) + 1
    assert read_token_files(write_token_files(table(spark, []), new_folder(spark, "t"), name, end_id=1)).count() == 0


def test_archives_store_long_payloads_once(spark):
    long = "<p>" + "é" * 60 + "</p>"
    rows = [(5, "http://a/", long), (3, None, long), (9, "b c", "short"), (10, "b", "short"), (11, "", None), (5, "http://a/", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = read_archives(write_archives(pages, new_folder(spark, "w"), file_bytes=1)).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got if r.page_id != 5) == [
        (3, "response", None, 127), (9, "response", None, 5), (10, "response", None, 5), (11, "response", None, 0)]
    assert [(r.record_type, r.refers_to, r.payload) for r in got if r.page_id == 5] == [("revisit", 3, None)] * 2
    assert next(bytes(r.payload).decode() for r in got if r.page_id == 3) == long
    assert read_archives(write_archives(pages.limit(0), new_folder(spark, "w"))).count() == 0


def test_archived_pages_equal_a_plain_loop(spark):
    # Made-up pages around the length from which payloads are stored once, many of them repeated.
    pick = random.Random(6)
    kinds = [None, "", "\r\n\r\n", "WARC/1.1\r\n", *(c * n for c in "aé漢" for n in (33, 34, 49, 50, 99, 100, 300))]
    rows = [(i, "http://a/" + str(i % 4), pick.choice(kinds)) for i in pick.sample(range(10000), 150)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    first, wanted = {}, {}
    for i, url, html in sorted(rows):
        payload = (html or "").encode()
        response = first.setdefault(payload, i) if len(payload) >= 100 else i
        wanted[i] = (url, len(payload), hashlib.sha256(payload).hexdigest(), "response" if response == i else "revisit",
                     None if response == i else response, payload if response == i else None)
    got = read_archives(write_archives(pages, new_folder(spark, "w"), file_bytes=2000)).collect()
    assert len(got) == len(rows)
    assert {r.page_id: (r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                        None if r.payload is None else bytes(r.payload)) for r in got} == wanted


def test_licences_by_phrase_and_by_notice(spark):
    rows = [None, "", "Released under the MIT License, CC-BY and the mit  license", "x " * 300 + NOTICES["mit"] + " y" * 90,
            NOTICES["bsd"].replace("binary", "other"), "licence free text " * 50]
    got = [r[1:8] for r in scan_licenses(table(spark, rows)).orderBy("doc_id").collect()]
    assert got[0] == got[1] == (0, 0, None, None, "", "", 0.0)
    assert got[2] == (11, 3, 3, 9, "cc-by,mit", "cc-by,mit", 1.0)
    assert got[3][1:] == (0, None, None, "", "mit", 1.0)
    assert got[4][5] == "bsd" and 0.8 <= got[4][6] < 1
    assert got[5][5:] == ("", 0.0)


def test_every_copy_of_a_notice_is_reported(spark):
    text = ("x " * 300).join(["", NOTICES["mit"], NOTICES["mit"].replace("merge", "join"), NOTICES["bsd"], NOTICES["mit"]])
    row = scan_licenses(table(spark, [text])).first()
    assert [n.label for n in row.notices] == ["bsd", "mit", "mit", "mit"]
    assert (row.labels, row.score) == ("bsd,mit", 1.0) and row.notices[2].score < 1


def test_each_notice_has_its_own_label():
    index = NoticeIndex(NOTICES, {}, 0.8)
    for label, notice in NOTICES.items():
        assert [(x, score) for x, _, score in index.find(words_of(f"see {notice} end".encode()))] == [(label, 1.0)]
        for gap in ("", " and so on we go "):
            copies = words_of(gap.join([notice + " "] * 4).encode())
            assert [x for x, _, _ in index.find(copies)] == [label] * 4
    assert index.find([]) == index.find([b"software"]) == []


def test_blocks_equal_looking_at_all():
    # Made-up notices and texts of few words, so that many blocks match.
    pick, notices = random.Random(4), {"x": "a b c d e f", "y": "b b c g h", "z": "a b c d e f i"}
    index = NoticeIndex(notices, {b"a": 5, b"b": 9, b"i": 1}, 0.7)
    for _ in range(400):
        words = [pick.choice("abcdefghijkl").encode() for _ in range(pick.randint(0, 40))]
        matches = []
        for label, notice in notices.items():
            sought, size = set(notice.encode().split()), min(len(notice.split()), len(words))
            for start in range(len(words) - size + 1):
                shared = len(sought & set(words[start:start + size]))
                if shared >= 0.7 * len(sought):
                    matches.append((-shared / len(sought), -shared, start, label, size))
        want: list[tuple] = []
        for score, _, start, label, size in sorted(matches):
            if all(start + size <= s or s + n <= start for _, s, _, n in want):
                want.append((label, start, -score, size))
        assert index.find(words) == sorted(x[:3] for x in want)


def test_quality_counts_and_verdicts(spark):
    good = [" ".join(f"word{(i * j) % 97}" for j in range(1, 40)) for i in range(1, 40)]
    rows = [*good, None, "", "a b\na b\n \n", "one two three four five " * 9, "## $$ " + " ".join(f"&&{i}" for i in range(30))]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(39)] + [(200, None, None)], "doc_id long, quality int, toxic int")
    got = quality_rules(table(spark, rows), labels).orderBy("doc_id").collect()
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row, text in zip(got, rows):
        words, lines = word.findall(text or ""), [x for x in (text or "").split("\n") if word.search(x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
    assert all(r.kept for r in got[:39]) and not any(r.kept for r in got[39:])
    assert quality_rules(table(spark, []), labels.limit(0)).count() == 0


def test_every_trusted_document_counts(spark):
    docs = spark.range(30_000).withColumnRenamed("id", "doc_id")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    trusted = trusted_documents(docs, labels, "doc_id")
    marked = mark_trusted(docs, trusted, "doc_id").groupBy("fold").agg(F.count("*"), F.expr("count_if(doc_id % 10 = 0)")).collect()
    assert sorted(map(tuple, marked), key=str) == [*((i, 5400, 0) for i in range(5)), (None, 3000, 3000)]
    assert [lowest_trusted_score(spark.range(n).select(F.col("id").cast("double").alias("score")))
            for n in (0, 1, 1000, 1001, 5400)] == [float("-inf"), 0, 0, 1, 5]


def test_every_trusted_document_sets_weights_and_threshold(spark):
    # Made-up texts: each has a word of its own, four times.
    docs = table(spark, [f"common {i} {i} {i} {i} words" for i in range(40)])
    trusted = trusted_documents(docs, spark.range(20).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic"), "doc_id")
    ratios = likelihood_ratios(docs, trusted, "text", "doc_id")
    score = {r.doc_id: r.score for r in ratios.collect()}
    assert min(score[i] for i in range(20)) > max(score[i] for i in range(20, 40))
    judged = [r.score for r in scores_by_others(ratios, trusted, "doc_id").collect()]
    assert len(judged) == 20 and max(judged) < min(score[i] for i in range(20))


def test_short_items_and_items_without_blanks_are_found(spark):
    long = "東京から大阪まで新幹線で行くと何時間かかりますか"
    benchmark = spark.createDataFrame([(1, long), (2, "首都はどこ"), (3, "Red Sea"), (4, "?!")], "item_id long, text string")
    rows = ["問題" + long + "答え", "日本の首都はどこですか", "the red, sea", "a bored sea", "red seas", "Ered sea", "首都はどこ", "?!"]
    found = find_test_items(table(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(0, 1, 0), (1, 2, 0), (2, 3, 0), (6, 2, 0)]


def test_larger_corpora_keep_no_more_symbol_junk(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    junk = quality_rules(docs, labels).where("NOT base_failed AND n_symbols > 0.15 * word_chars")
    kept, n = junk.selectExpr("count_if(kept)", "count(*)").first()
    assert n > 300 and kept < 0.02 * n


def test_quality_verdicts_hold_for_labels_not_seen(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    verdicts = quality_rules(docs, labels.where("doc_id % 2 = 0")).where("NOT base_failed")
    kept = {r.quality: r.share for r in verdicts.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality")
            .agg((F.count_if("kept") / F.count("*")).alias("share")).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.2


def test_edit_distance_equals_the_table():
    pick = random.Random(2)
    for _ in range(500):
        item, text = ("".join(pick.choice("abc") for _ in range(pick.randint(*n))) for n in ((1, 12), (0, 25)))
        last = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            now = [i]
            for j, d in enumerate(text, 1):
                now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (c != d)))
            last = now
        assert _closest(_places(item), len(item), text, -1) == (min(last), last.index(min(last)))


def test_test_items_are_found_with_edits(spark):
    item = "Which of these seven rivers runs through the old capital and then north into the sea?"
    rows = [None, "", "x y. " + item + " z", "so: " + item.replace("seven", "six").upper(), item[:40], "a river runs north " * 40]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, item)], "item_id long, text string")
    found = find_test_items(table(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(2, 1, 0), (2, 4, 0), (3, 1, 4), (3, 4, 4)]
    assert sorted(r.doc_id for r in decontaminate(table(spark, rows), benchmark).collect()) == [0, 1, 4, 5]
    assert find_test_items(table(spark, rows), benchmark.limit(0)).count() == 0


def test_a_worker_remembers_for_one_step_at_a_time():
    first = worker_memory("a", dict)
    assert worker_memory("a", dict) is first
    worker_memory("b", dict)
    assert worker_memory("a", dict) is not first
