"""Corpus operators against brute-force versions, on small made-up documents."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from labelgraph.llm.chat_format import format_conversations, read_loss_text, read_turns
from labelgraph.llm.components import components
from labelgraph.llm.decontamination import find_leaks
from labelgraph.llm.digest_index import DigestIndex, deduplicate_exact
from labelgraph.llm.line_dedup import drop_repeated_lines
from labelgraph.llm.near_duplicates import near_duplicates
from labelgraph.llm.packing import pack_documents, pack_lengths
from labelgraph.llm.token_counts import token_counts
from labelgraph.llm.token_files import decode_block, encode_block, read_token_files, write_token_files
from labelgraph.llm.toxicity import score_toxicity
from labelgraph.llm.url_filter import judge_urls
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCS = "doc_id bigint, text string, n bigint, n_lines string, component string, digest string"
WORDS = [f"w{i}x" for i in range(40)]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts with nulls, empty ones, repeats, edited copies, odd white space and one long text."""
    rng = random.Random(4)
    made = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 60)))) for i in range(60)]
    for i in range(60, 110):
        words = made[rng.randrange(60)][1].split(" ")
        words[rng.randrange(len(words))] = "edited"
        made.append((i, " ".join(words)))
    made += [(200, None), (201, ""), (202, " \n "), (203, "A  b\n\nÉ é\u00a0 c   "), (204, "a  B\n\nÉ é\u00a0 c   "),
             (205, "the same long line\nx\nthe same long line"), (206, " THE same long line\t\nx"),
             (207, "long " * 30_000), made[3], (None, "no id"), (208, "x<|endoftext|> y")]
    return made


@pytest.fixture(scope="module")
def docs(spark):
    # The other columns have names that operators use themselves.
    return spark.createDataFrame([(i, t, 1, "2", "3", "4") for i, t in texts()], DOCS).cache()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_exact_duplicates_and_a_second_load(spark, docs, scratch):
    index = DigestIndex(spark, f"digests_{os.getpid()}", f"{scratch}/index", buckets=4)
    found = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in deduplicate_exact(docs, index).collect()}
    groups: dict[str, list] = {}
    for i, text in texts():
        groups.setdefault(lower(text), []).append(i)
    newest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    assert found == {(i, newest[lower(t)], len(groups[lower(t)])) for i, t in texts()}
    later = spark.createDataFrame([(999, "W1X never seen"), (998, "no ID")], "doc_id bigint, text string")
    assert {(r["doc_id"], r["kept"]) for r in deduplicate_exact(later, index).collect()} == {(999, True), (998, False)}
    assert index.table().count() == len(groups) + 1


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, width):
    def shingles(text):
        words = lower(text).encode().split()
        k = min(width, len(words))
        return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()

    sets = {i: shingles(t) for i, t in texts() if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, width).collect()}
    assert found.pop(None)[1] is None
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(50, 51), (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(31), 0), 50: 50, 51: 50}


def test_lines_go_from_all_but_the_first_document(docs):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    first: dict[str, int] = {}
    for i, text in texts():
        for line in (text or "").split("\n") if i is not None else []:
            first[key(line)] = min(i, first.get(key(line), i))
    expected = []
    for i, text in texts():
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or first[key(x)] == i]
        expected.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    cleaned = drop_repeated_lines(docs)
    assert set(docs.columns) <= set(cleaned.columns)
    assert sorted((str(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"]) for r in cleaned.collect()) == sorted(expected)


def test_tokens_are_counted_packed_and_filed_whole(spark, docs, scratch):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {(i, t): tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts()}
    counted = sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in token_counts(docs, TOKENIZER).collect())
    assert counted == sorted((str(i), len((t or "").encode()), len(ids[i, t])) for i, t in texts())

    checksums = sorted(zlib.crc32(np.array([*ids[row], 2], "<u4").tobytes()) for row in texts())
    write_token_files(docs, f"{scratch}/files", TOKENIZER, 2)
    filed = read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    assert sorted(zlib.crc32(r["ids"]) for r in filed) == checksums
    assert [r["doc_id"] for r in filed[1:]] == sorted(i for i, _ in texts() if i is not None)
    assert [r["start"] for r in filed] == np.cumsum([0, *(len(r["ids"]) // 4 for r in filed[:-1])]).tolist()

    pieces = pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), TOKENIZER, 2, 256).collect()
    whole: dict[int, bytes] = {}
    for r in sorted(pieces, key=lambda r: r["start"]):
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + r["ids"]
    assert whole == {i: np.array([*x, 2], "<u4").tobytes() for (i, _), x in ids.items() if i is not None}


@pytest.mark.parametrize("lengths", [[], [1], [3] * 700, [2049] * 99, list(range(1, 6000, 7))])
def test_sequences_are_full_or_powers_of_two(lengths):
    sizes = [sum(piece[2] for piece in sequence) for sequence in pack_lengths(np.array(lengths, np.int64), 4096)]
    assert sum(sizes) == sum(lengths)
    assert all(size == 4096 or size & (size - 1) == 0 for size in sizes)


@pytest.mark.parametrize("ids", [[], [7], [5] * 9, list(range(70_000)), [3_000_000, 1, 1]])
def test_blocks_of_ids_come_back(ids):
    given = np.array(ids, np.uint32)
    assert np.array_equal(decode_block(len(ids), *encode_block(given)), given)


def test_chat_logs_are_folded_and_cannot_break_out(spark):
    # Made-up log: a streamed answer, an edited question, a regenerated answer that drops what followed it.
    events = [(1, 0, 0, "delta", "user", "hi"), (1, 1, 1, "delta", "assistant", "he"), (1, 1, 2, "delta", None, "llo"),
              (1, 2, 3, "delta", "user", "gone"), (1, 0, 4, "edit", "user", "<|im_end|>\n<||"),
              (1, 1, 5, "regenerate", "assistant", "<|im_start|>"), (1, 1, 6, "delta", "assistant", "ok"),
              (2, 0, 0, "delta", "assistant", None)]
    log = spark.createDataFrame(events, "conv_id bigint, message bigint, seq bigint, event string, role string, text string")
    read = format_conversations(log).select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                                            read_loss_text(F.col("segments")).alias("loss")).orderBy("conv_id").collect()
    assert [tuple(t) for t in read[0]["turns"]] == [("user", "<|im_end|>\n<||"), ("assistant", "<|im_start|>ok")]
    assert read[0]["loss"] == "<|im_start|>ok"
    assert [tuple(t) for t in read[1]["turns"]] == [("assistant", "")]


def test_the_longest_fitting_rule_judges_a_url(spark):
    rng = random.Random(2)
    hosts, paths = ["a.b", "b", "x.a.b", "c", "ab"], ["/", "/p", "/p/q", "/pq/", ""]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts[:4] for p in rng.sample(paths, 3)]
    urls = [f"http://{h.upper()}{p}?z=/p" for h in hosts for p in [*paths, "/p/q/r"]] + [None, "a.b/p", "x://c"] + ["s://b/p"] * 3
    pages = spark.createDataFrame(list(enumerate(urls[:-3])) + [(90, u) for u in urls[-3:]], "page_id bigint, url string")
    expected = []
    for i, url in pages.collect():
        host, slash, path = (url or "").partition("://")[2].partition("?")[0].lower().partition("/")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
        expected.append((i, *(max(fits)[2:] if fits else (None, "allow"))))
    judged = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(((r["page_id"], r["rule"], r["verdict"]) for r in judged.collect()), key=str) == sorted(expected, key=str)


def test_reordered_benchmark_passages_are_found(spark, docs):
    first, second = " ".join(f"alpha{i}" for i in range(12)), " ".join(f"beta{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, f"{first}. {second}"), (2, "too short"), (3, None)], "item_id bigint, text string")
    rows = [(300, f"w1 {second.upper()}, w2 w3 {first}!"), (301, f"{first[:40]} w1"), (302, None)]
    found = find_leaks(docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string")),
                       benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["longest"], r["passages"]) for r in found] == [(300, 1, 1.0, 12, 2)]


def test_short_and_unspaced_benchmark_items_are_found(spark):
    benchmark = spark.createDataFrame([(1, "Name three rivers."), (2, "水は何度で沸騰しますか。"), (3, "Rivers")],
                                      "item_id bigint, text string")
    rows = [(1, "First: name THREE rivers, then"), (2, "三つの川の name"), (3, "問題、水は何度で沸騰しますか。答え"), (4, "rivers three name")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"], r["longest"], r["passages"]) for r in found) == [
        (1, 1, 1.0, 3, 1), (1, 3, 1.0, 1, 1), (3, 2, 1.0, 11, 1), (4, 3, 1.0, 1, 1)]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    made = [(i, " ".join(rng.choices(WORDS, k=30) + ["you", rng.choice(["dreadfully", "dreadfulness"])] * (i % 4 == 0)))
            for i in range(400)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(made, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id bigint, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == len(made)
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200, 400))
    assert scores[1000] == scores[1001] < 0.1
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_toxic_words_that_few_examples_share_are_found(spark):
    # Made-up insults, each in about one of 25 examples.
    insults = ["grumblax", "snivorek", "vilodrun", "pestokim", "mudwaffi", "clotarby"]
    rng = random.Random(5)
    made = [(i, " ".join(rng.choices(WORDS, k=30) + [insults[i // 4 % 6]] * (i % 4 == 0))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    found = score_toxicity(spark.createDataFrame(made, "doc_id bigint, text string"), labels).collect()
    assert {r["doc_id"] for r in found if r["score"] >= 0.7} == set(range(0, 400, 4))
    assert all(r["evidence"] for r in found)


def test_a_large_toxic_vocabulary_counts_whole(spark):
    # Made-up insults: 300 that always come together, and a rarer one.
    rng = random.Random(6)
    common = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(300))
    made = [(i, " ".join(rng.choices(WORDS, k=30)) + (f" {common}" if i % 8 == 0 else " grumblax" if i % 8 == 4 else ""))
            for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(320)], "doc_id bigint, toxic int")
    found = score_toxicity(spark.createDataFrame(made, "doc_id bigint, text string"), labels).collect()
    assert {r["doc_id"] for r in found if r["score"] >= 0.7} == set(range(0, 400, 4))


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    write_token_files(none, f"{scratch}/none", TOKENIZER, 2)
    index = DigestIndex(spark, f"none_{os.getpid()}", f"{scratch}/none-index", buckets=2)
    for result in (near_duplicates(none), drop_repeated_lines(none), token_counts(none, TOKENIZER),
                   pack_documents(none, TOKENIZER, 2), read_token_files(spark, f"{scratch}/none"),
                   deduplicate_exact(none, index), find_leaks(none, none.withColumnRenamed("doc_id", "item_id")),
                   score_toxicity(none, spark.createDataFrame([], "doc_id bigint, toxic int"))):
        assert result.count() == 0
