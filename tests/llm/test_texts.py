"""Operators that judge or encode one text at a time. All rows are made up for the test."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from feedlens.llm.contamination import mark_contamination, remove_contamination
from feedlens.llm.language_model import fit_language_model, score_texts
from feedlens.llm.pieces import PieceCoder, decode_pieces, encode_pieces
from feedlens.llm.quality import judge_quality
from feedlens.llm.suffix_dedup import remove_repeated_bytes
from feedlens.llm.token_counts import TokenCounter, count_tokens
from feedlens.llm.toxicity import fit_toxicity, score_toxicity
from feedlens.llm.url_rules import index_rules, judge_urls, rule_table

ODD = [None, "", " ", "   a", "a ", "a\n \n b", "x▁y ▁ z", "漢字 and  more    b", "<|endoftext|> a", "é" * 300 + " b " * 50,
       "ab\n" * 200, "it's  we'll\t\tx \x1c b", "same", "same"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int, cleaned string")


def test_token_counts_equal_whole_encoding(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter = TokenCounter(path)
    expected = [len(counter.tokenizer.encode(t or "", add_special_tokens=False)) for t in ODD]
    got = {r.doc_id: r.size for r in count_tokens(odd, path, into="size").collect()}
    assert got == dict(enumerate(expected))
    assert TokenCounter(path, chunk_chars=40, overlap_chars=4).counts(ODD) == expected


def test_pieces_restore_texts_and_follow_the_seed(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decode_pieces(encode_pieces(odd, path, dropout=0.3), path).collect()
    assert all(r.decoded == (r.text or "") for r in rows)
    import sentencepiece

    plain = [t for t in ODD if t and "▁" not in t]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [e.tolist() for e in PieceCoder(path, 0).encode(plain)] == library.encode(plain)
    one, two, three = (PieceCoder(path, 0.3, seed).encode(plain) for seed in (1, 1, 2))
    assert all((a == b).all() for a, b in zip(one, two, strict=True))
    assert any(a.tolist() != b.tolist() for a, b in zip(one, three, strict=True))


def test_columns_of_the_same_name_stay(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{passage} end {i}", 1, 2, 3) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int, piece_ids int, n_tokens int")
    path = os.environ["TOKENIZER_DIR"]
    done = encode_pieces(remove_repeated_bytes(docs), os.path.join(path, "piece_bpe_32k.model"))
    done = count_tokens(done, os.path.join(path, "byte_bpe_50k.json"))
    assert done.columns == [*docs.columns, "_piece_ids", "_n_tokens"]
    assert {(r.found, r.piece_ids, r.n_tokens) for r in done.collect()} == {(1, 2, 3)}


def test_dropout_is_drawn_for_each_occurrence():
    """A repeated word is cut in many ways, as a plain search with the same skipped merges cuts it."""
    coder = PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.2)
    text = "international " * 500
    one, other = (ids.tolist() for ids in coder.encode([text, text], [1, 2]))
    assert one != other and coder.decode(np.array(one)) == text
    starts = [i for i, piece in enumerate(one) if coder.spelled[piece].startswith(b" ")]
    assert len({tuple(one[a:b]) for a, b in zip(starts, starts[1:])}) > 10
    runs = [" international", " a▁b", " " + "long" * 20, "x", "  "] * 40
    draws = np.random.default_rng(3).integers(0, 1 << 64, len(runs), np.uint64)
    coder._learn(runs[:5])
    assert coder._draw(runs, draws) == [coder._cut(run, int(draw))[0] for run, draw in zip(runs, draws, strict=True)]


def test_words_are_remembered_in_arrays():
    """Pieces of words met before are two arrays and a number each, and forgetting them changes nothing."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [" ".join(f"word{i * k} of" for i in range(50)) for k in range(1, 9)] + [None, "", "a▁b " * 3, "long" * 20]
    coder, forgetful = PieceCoder(path, 0.3), PieceCoder(path, 0.3, memory=2)
    pieces = [ids.tolist() for ids in coder.encode(texts)]
    assert pieces == [forgetful.encode([text])[0].tolist() for text in texts]
    assert sorted(coder.known.values()) == list(range(len(coder.known)))
    assert len(coder.usual.sizes) == len(coder.merges.sizes) == len(coder.known) > len(forgetful.known)


def test_contamination(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([(1, f"Before. {item.upper()}! After", "x"), (2, "clean words here", "x"), (3, None, "x"),
                                  (4, "short one", "x"), (5, item[:40], "x")], "doc_id long, text string, contamination string")
    items = spark.createDataFrame([(7, item), (7, item), (8, "Short, one"), (9, None), (None, "clean")], "item_id long, text string")
    for block in (32 << 20, 20):
        rows = {r.doc_id: r["_contamination"] for r in mark_contamination(docs, items, block_bytes=block).collect()}
        assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in rows.items()} == {
            1: (13, 11, ["7"]), 2: (3, 1, []), 3: (0, 0, []), 4: (2, 2, ["8"]), 5: (7, 0, [])}
        left = {r.doc_id: r.text for r in remove_contamination(docs, items, block_bytes=block).collect()}
        assert left == {1: "Before. ! After", 2: " words here", 3: None, 5: item[:40]}
    assert mark_contamination(docs, items.limit(0)).where("_contamination.n_hit > 0").count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 6)))
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        rows.append((i, " ".join([*(word() for _ in range(30)), "grobzuk" if toxic else "good", word()]), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(2000, None, None), (2001, "", 1)], docs.schema)
    labels = docs.where("doc_id < 600").select("doc_id", "toxic").union(odd.select("doc_id", "toxic"))
    model = fit_toxicity(docs.select("doc_id", "text"), labels)
    scored = score_toxicity(docs.union(odd), model).where("doc_id >= 600").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in scored if r.doc_id < 2000) >= 0.98 * 300
    assert score_toxicity(odd, fit_toxicity(docs, labels.limit(0))).count() == 2


def test_language_model(spark):
    """Word counts are exact, and words that follow a pattern score above their frequency."""
    rng = random.Random(1)
    texts = [" ".join("Red green blue".split() * rng.randint(5, 30)) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_language_model(docs.where("doc_id % 5 <> 0"))
    seen = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*(t or "").lower().split(), 0])
    total = sum(seen.values())
    assert model.total == total
    extra = spark.createDataFrame([(999, "unseen Red")], docs.schema)
    rows = score_texts(docs.union(extra), model).collect()
    for r in rows:
        words = [*(("unseen Red" if r.doc_id == 999 else texts[r.doc_id]) or "").lower().split(), 0]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert (r.lm.n_tokens, r.lm.n_known) == (len(words), sum(seen[w] > 0 for w in words))
        assert r.lm.base_score == pytest.approx(base)
    held = [r.lm for r in rows if r.doc_id % 5 == 0 and r.lm.n_tokens > 1]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_quality_measures_and_cutoffs(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good + f" tail{i}", "en", "a") for i in range(50)]
    rows += [(100, None, "en", "a"), (101, "", None, None), (102, "a b c " * 40, "en", "a"), (103, good.replace(" ", "### "), "en", "a"),
             (104, "x y z\nq\nx y z\n \nx y z", "en", "b"), (105, "a a a a", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged, name = judge_quality(docs)
    got = {r.doc_id: r[name] for r in judged.collect()}
    assert len(got) == len(rows) and all(got[i].kept for i in range(50))
    assert got[100].n_words == got[101].n_words == 0 and got[101].base_failed
    assert got[102].n_repeat_words == 120 and got[102].base_failed
    assert got[103].n_symbols == 177 and not got[103].base_failed and not got[103].kept
    assert (got[104].n_dup_lines, got[104].n_repeat_words, got[104].word_chars) == (2, 9, 10)
    assert got[105].n_repeat_words == 4


def test_url_rules(spark):
    urls = {1: ("https://WWW.Example.com/en/x?y", "www.example.com/en/", "allow"), 2: ("http://a.example.com/en/", "example.com/en/", "block"),
            3: ("http://example.com", None, "allow"), 4: ("http://b.net/es/1#t", "net/es/", "block"), 5: (None, None, "allow"),
            6: ("no scheme.com/", None, "allow"), 7: ("http://notexample.com/en/", "com/", "allow"),
            8: ("http://cheap-pills.org/a", None, "block"), 9: ("http://b.net/english/es/", None, "allow")}
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()] + [(4, urls[4][0], "x")], "page_id long, url string, judged string")
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/en", "block")]
    judged, name = judge_urls(pages, rule_table(spark, rules[:4]))
    rows = judged.collect()
    assert len(rows) == 10
    assert {r.page_id: (r[name]["rule"], r[name].verdict) for r in rows} == {i: u[1:] for i, u in urls.items()}
    judged, name = judge_urls(pages, rule_table(spark, rules))
    assert {r.page_id: r[name]["rule"] for r in judged.collect()}[9] == "net/en"
    assert judge_urls(pages.limit(0), rule_table(spark, rules))[0].count() == 0


def test_hosts_with_a_blocked_token(spark):
    """Whole tokens of the host count, not parts of words or the path; each rule is filed under its token."""
    urls = {"https://blog.adult-x.example.net/a": "block", "http://ads-track.example.org": "block", "http://ADS.example.org:80/": "block",
            "http://my.pills/": "block", "http://mycasino7.org/": "block", "http://loads.example.org/ads/adult": "allow",
            "http://adulthood.example.org/": "allow", "http://ads.example.com/": "allow"}
    rules = rule_table(spark, [("com/", "allow")])
    judged, name = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    assert {r.url: r[name].verdict for r in judged.collect()} == urls
    filed = index_rules(rules, spark.createDataFrame([("ads",)], "token string")).where("token = 'ads'").collect()
    assert len(filed) == 1 and filed[0].verdict == "block"
