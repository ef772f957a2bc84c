"""Text operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import os
import random
import re
import zlib
from itertools import combinations
from urllib.parse import urljoin

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ohlcspark.llm import bpe, chat, graph, language, minhash, packing, passages, quality, simhash, suffixes, text, token_files, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string, part int"


def table(spark, texts, lang="en"):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(k, t, lang, None, None, "x", 1) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeé漢") for _ in range(draw.randrange(1, 8))) for _ in range(300)]
    plain = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 200))) for _ in range(40)]
    shared = " ".join(draw.choice(words) for _ in range(30))
    mixed = [f"{a} {shared}\n{b}" for a, b in zip(plain[::4], plain[1::4])]
    return [None, "", " \n", "one", "a" * 3000, *plain, plain[0], plain[0], plain[1] + " x", *mixed, "same line\nsame line\n" * 40]


def test_components_are_the_reachable_sets(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(5, 3), (3, 5), (7, 7), (50, 60), (60, 3)]
    rows = graph.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    found = {r.node: r.component for r in rows}
    assert len(rows) == len(found) == 35
    assert all(found[k] == 10 for k in range(10, 41)) and {found[k] for k in (3, 5, 50, 60)} == {3}


def test_suffix_order_and_repeats():
    draw = np.random.default_rng(2)
    for _ in range(60):
        data = draw.integers(97, 97 + draw.integers(1, 5), int(draw.integers(1, 300))).astype(np.uint8)
        wanted = draw.random(len(data)) < 0.6
        order = suffixes.suffix_order(data, wanted, 50)
        heads = [data.tobytes()[i : i + 50] for i in order]
        assert sorted(order) == np.flatnonzero(wanted).tolist() and heads == sorted(heads)


def check_passages(spark, texts):
    found = {r.doc_id: r for r in passages.remove_repeats(table(spark, texts)).collect()}
    first = {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = b"\1" * 50
        assert found[doc_id].kept == bytes(c for c, g in zip(data, gone) if not g)


def test_repeated_passages_match_brute_force(spark, texts):
    check_passages(spark, texts)
    cleaned = passages.without_repeats(table(spark, texts))
    assert cleaned.columns == table(spark, texts).columns and cleaned.count() == len(texts)


def test_repeated_rows_come_back_as_often_as_they_went_in(spark):
    passage = "a passage of well over fifty bytes that both documents hold in full "
    rows = [(1, passage), (2, passage), (2, passage), (2, passage), (None, passage), (3, "x" + passage)]
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept) for r in found) == [(1, passage.encode()), (2, b""), (2, b""), (2, b""), (3, b"x")]


def test_no_task_compares_all_texts_with_a_common_passage(spark, monkeypatch):
    draw = random.Random(3)
    own = ["".join(draw.choices("abcdefgh ", k=120)) for _ in range(400)]
    passage = "".join(draw.choices("ijklmnop ", k=200))
    texts = [f"{a}{passage}{b}{'-=' * (k % 50)}" for k, (a, b) in enumerate(zip(own[::2], own[1::2]))]

    def largest_group():
        docs = table(spark, texts).select("doc_id", F.col("text").cast("binary").alias("text"))
        spans = passages._spans_to_compare(docs, docs.select("doc_id").limit(0), 8)
        return spans.filter("body is not null").groupBy("anchor").count().agg(F.max("count")).first()[0]

    assert largest_group() > 100
    monkeypatch.setattr(passages, "COMMON_DOCS", 20)
    # Up to three documents of each of the eight batches are not counted.
    assert largest_group() < 20 + 3 * 8
    check_passages(spark, texts)


def test_simhash_groups_match_brute_force(spark, texts):
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    group = {k: k for k in prints}
    for _ in prints:
        for a, b in combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert prints[0] == prints[1] == prints[2] == 0


def test_every_pair_of_two_flipped_bits_is_linked(spark):
    base = 0x123456789ABCDEF0
    flips = [base] + [base ^ 1 << a ^ 1 << b for a, b in combinations(range(63), 2)][::37]
    rows = simhash.group_by_distance(spark.createDataFrame(list(enumerate(flips)), "doc_id long, fingerprint long")).collect()
    assert {r.component_id for r in rows} == {0}


def test_fingerprints_estimate_similarity(spark, texts):
    docs = table(spark, texts).withColumn("print", minhash.fingerprint("text"))
    pairs = docs.alias("a").join(docs.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id")).select(
        minhash.likeness("a.print", "b.print").alias("guess"), minhash.jaccard("a.text", "b.text").alias("true"))
    assert all(abs(r.guess - r.true) < 0.2 for r in pairs.collect())
    groups = {r.doc_id: r.group_id for r in minhash.near_duplicates(table(spark, texts)).collect()}
    assert len(groups) == len(texts) and groups[45] == groups[46] == 5 and groups[0] == groups[1] == groups[2] == 0


def test_pairs_within_a_template_family_are_found(spark):
    # 160 runs of five words are common to all, 4 more to each pair: similarity 0.78 and 0.82.
    frame = " ".join(f"t{k}" for k in range(164))
    texts = [" ".join([frame, *(f"p{k // 2}.{j}" for j in range(4)), *(f"o{k}.{j}" for j in range(18))]) for k in range(600)]
    sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
            group[b] = group[a]
    assert len(set(group)) == 300
    assert {r.doc_id: r.group_id for r in minhash.near_duplicates(table(spark, texts)).collect()} == dict(enumerate(group))


def test_quality_counts_and_verdict(spark, texts):
    rows = {r.doc_id: r for r in quality.judge_quality(table(spark, texts), table(spark, texts).filter("doc_id > 4")).collect()}
    for doc_id, text in enumerate(texts):
        words, row = WORD.findall(text or ""), rows[doc_id]
        runs = list(zip(words, words[1:], words[2:]))
        again = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) and not (row.kept and row.base_failed)


def test_language_on_unseen_texts(spark):
    draw, rows = random.Random(1), []
    sounds = {"aa": ["la", "mo", "ri", "é"], "bb": ["sch", "ung", "ver", "ü"], "cc": ["th", "ing", "er", "wh"]}
    for k in range(300):
        lang = draw.choice(list(sounds))
        rows.append((k, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(20)), lang))
    docs = spark.createDataFrame([*rows, (300, None, "aa"), (301, "123 !", "bb"), (302, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs.filter("doc_id % 2 = 0"))).collect()}
    assert all(found[k].lang_pred == lang and 0 <= found[k].score <= 1 for k, _, lang in rows if k % 2)
    assert {found[k].lang_pred for k in (300, 301, 302)} == {"und"}


def test_languages_and_scripts_do_not_crowd_out_contexts(spark):
    # Thirty made-up languages of the same syllables: only the order of three letters tells them apart.
    draw, rows = random.Random(4), []
    kinds = [draw.sample(["abc", "acb", "bac", "bca", "cab", "cba", "éñ漢", "é漢ñ", "漢éñ", "жщю", "жющ", "щжю"], 4) for _ in range(30)]
    for k in range(1200):
        rows.append((k, " ".join(draw.choices(kinds[k % 30], k=60)) + "".join(map(chr, range(0x100, 0x800, 29))), f"l{k % 30:02}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 600"))
    seen = {bytes([0x20] * 3 + list(language._FOLD[np.frombuffer(t.encode(), np.uint8)]))[j : j + 4] for _, t, _ in rows[:600] for j in range(len(t.encode()))}
    assert {int(g).to_bytes(4, "big") for g in model.levels[3].grams} == seen
    found = language.identify(docs.filter("doc_id >= 600"), model).join(docs, "doc_id")
    assert found.filter("lang = lang_pred").count() > 0.95 * 600


def test_stages_take_repeated_rows_and_missing_ids(spark, tmp_path):
    draw = random.Random(8)
    rows = [(k, " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80)), "en", None, None, "x", 1) for k in range(20)]
    docs = spark.createDataFrame([*rows, rows[3], rows[3], (None, *rows[4][1:])], SCHEMA)
    docs.selectExpr("doc_id", "1 quality").write.parquet(str(tmp_path / "labels.parquet"))
    assert None not in {r.doc_id for r in corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()}
    known = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in known.collect()) == sorted([*range(20), 3, 3])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()) == list(range(20))


def test_packing_is_optimal_and_whole(spark):
    draw = np.random.default_rng(1)
    for _ in range(60):
        n, buckets = int(draw.integers(1, 9)), int(draw.integers(1, 5))
        lengths, counts = np.sort(draw.choice(30, n, False)), draw.integers(1, 9, n)

        def padding(edges):
            return sum(c * (min(e for e in edges if e >= x) - x) for x, c in zip(lengths, counts))

        best = min(padding((*inner, lengths[-1])) for k in range(buckets) for inner in combinations(lengths[:-1], k))
        assert padding(packing.best_boundaries(lengths, counts, buckets)) == best
    rows = [(k, None if k == 3 else int(draw.integers(0, 900))) for k in range(500)] + [(500, 90_000)]
    done = packing.pack(spark.createDataFrame(rows, "doc_id long, size long"), "size", budget=4096).toPandas()
    batches = done.groupby(["bucket_length", "batch"])
    assert len(done) == 501 and (batches.size() * batches["bucket_length"].first())[lambda x: x > 4096].size == 1
    assert (batches["slot"].nunique() == batches.size()).all() and (done["bucket_length"] >= done["size"].fillna(0)).all()


def test_buckets_end_at_a_real_length(spark):
    rows = [(k, 1000 + 37 * k) for k in range(200)]
    done = packing.pack(spark.createDataFrame(rows, "doc_id long, size long"), "size")
    longest = done.groupBy("bucket_length").agg(F.max("size").alias("size")).collect()
    assert len(longest) == packing.BUCKETS and all(r.bucket_length == r.size for r in longest)


def test_chats_read_back_as_written(spark):
    # Invented turns that quote the template's own marks.
    hard = ["</s>", "<s>[INST] a [/INST]</s>", "[INST]x[/INST]", "\\l\\e\\b", "[ROLE]user[/ROLE]", "\\</s", "", None, "é\n漢"]
    rows = [(k, j, role, text) for k, text in enumerate(hard) for j, role in enumerate(["user", "assistant", "system", "a]</s>", None])]
    shown = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in shown.withColumn("turns", chat.parse(F.col("formatted"))).collect():
        assert [tuple(t) for t in row.turns] == [(role or "", text or "") for k, _, role, text in rows if k == row.conv_id]


def test_url_rules_and_inherited_blocks(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("bad.net/", "block")]
    urls_ = ["http://a.EXAMPLE.org/es/1?x", "http://notexample.org/es/1", "https://bad.net/", "http://copy.com/a", "http://far.com/", "http://kept.org/", "http://free.com/", None, "no host"]
    pages = spark.createDataFrame(list(enumerate(urls_)), "page_id long, url string")
    links = spark.createDataFrame([(urls_[3], urls_[2]), (urls_[4], urls_[3]), (urls_[5], urls_[2])], "url string, target string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules, links).collect()}
    assert [found[k] for k in range(9)] == ["block", "allow", "block", "block", "block", "allow", "allow", "allow", "allow"]


def test_relative_links_carry_blocks(spark):
    page = "http://a.org/x/y/z?q=1#f"
    cases = ["/new", "new", "../new", "../../../new", ".", "..", "./a/../b?c=../d", "?n=2", "#top", "//b.org/x", "https://c.org/../x", "/go?to=http://d.org/"]
    links = spark.createDataFrame([(t,) for t in [*cases, "mailto:me"]], "target string").withColumn("url", F.lit(page))
    found = {r.target: r.full for r in links.withColumn("full", urls.resolve(F.col("target"), F.col("url"))).collect()}
    assert found == {t: urljoin(page, t) if t != "#top" else "http://a.org/x/y/z?q=1#top" for t in cases} | {"mailto:me": None}
    rows = [(0, "http://a.org/old", '<link rel="canonical" href="/bad/1">'), (1, "http://a.org/x/old", '<meta http-equiv="refresh" content="0; url=../bad/2">'), (2, "http://a.org", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = urls.judge_urls(pages, [("a.org/bad/", "block")], urls.page_links(pages))
    assert {r.page_id: r.verdict for r in verdicts.collect()} == {0: "block", 1: "block", 2: "allow"}


def test_byte_pairs_equal_the_library(spark, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.byte_pairs(ranks).ranks, special_tokens={})
    for row in bpe.decode_documents(bpe.encode_documents(table(spark, texts), ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text) and row.decoded == text.encode()


def test_a_language_with_only_long_texts_is_learned(spark):
    rows = [(k, ("abba ada " if k % 2 else "zuzu yoyo ") * 4000, "aa" if k % 2 else "zz") for k in range(6)]
    docs = spark.createDataFrame([*rows, (6, "yoyo zuzu", None), (7, "ada", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert found == {k: "aa" if k % 2 else "zz" for k in range(8)}


def test_token_table_round_trip(spark, texts, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    token_files.write_token_table(table(spark, texts), vocabulary, str(tmp_path / "tokens"))
    found = {r.doc_id: r for r in token_files.read_token_table(spark.read.schema(token_files.SCHEMA).parquet(str(tmp_path / "tokens")), 16).collect()}
    tokenizer, start = token_files.WordEncoder(vocabulary).tokenizer, 0
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 25, 31])
def test_bits_unpack_from_any_place(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype(np.uint32)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (token_files.unpack_bits(packed, width, 13, 700) == ids[13:713]).all()


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    assert language.identify(none, language.train(none)).count() == 0
    for job in (passages.remove_repeats, simhash.near_duplicates, minhash.near_duplicates):
        assert job(none).count() == 0
    assert quality.judge_quality(none, none).count() == 0
    assert packing.pack(packing.byte_lengths(none), "n_tokens").count() == 0


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_ids_equal_those_of_the_library(name, by_word):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    draw = random.Random(9)
    parts = ["The", "QUICK", "don't", "'s", "x2", "3.14", "(a)", "ΟΔΟΣ", "ΟΔΟΣ.", "É", "E\u0301", "\u0301", "漢字", "\u00a0", "\u3000b", "\x1c", "\x85", "<|endoftext|>", "--", "İ", "\x01", "a\x01"]
    gaps = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "", ""]
    texts = ["", "a" * 30_000, *["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randrange(60))) for _ in range(300)]]
    assert encoder.by_word == by_word
    for _ in range(2):
        ids, sizes = [], []
        for _, _, some in text.slices(pa.array(texts), 4000):
            for found, into in zip(encoder.encode(some), (ids, sizes)):
                into.extend(found.tolist())
        whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert sizes == list(map(len, whole)) and ids == [i for one in whole for i in one]


def test_token_table_of_no_or_one_document(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    for size in (0, 1):
        path = str(tmp_path / str(size))
        token_files.write_token_table(table(spark, [None]).limit(size), vocabulary, path)
        rows = token_files.read_token_table(spark.read.schema(token_files.SCHEMA).parquet(path), 16).collect()
        assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(0, 0, 1)] * size
