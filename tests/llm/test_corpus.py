"""Corpus operators against plain recomputations on small, invented texts, odd rows included."""

from __future__ import annotations

import datetime
import json
import os
import random
import re
import textwrap
import zlib
from array import array
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import bpe, components, licences, mixing, order_minhash, quality, repeats, rules, simhash
from tidemark.llm import token_counts, url_lists

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def invented_texts() -> list[str | None]:
    """Made-up texts: prose, copies, small edits, a shared passage, repeats, and odd ones."""
    rng = random.Random(7)
    prose = [" ".join(rng.choices(["sun", "moon", "Über", "tree", "river", "the", "a", "stone", "fish"], k=n))
             for n in (1, 5, 19, 40, 80, 200, 3000)]
    passage = " ".join(f"w{i}" for i in range(60))
    return [None, "", " \n\t", *prose, prose[4], prose[4], prose[5].replace("fish", "bird", 1), f"start {passage} end",
            f"  other\n{passage}", "again " * 90, "\x85 no break　 space", "x" * 20_000, f"{passage} {passage}"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(invented_texts())]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_golay_keys_cover_every_pair_within_four_bits():
    """Any two fingerprints up to four bits apart share a key that one of them is found by."""
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63, 3000)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in base], np.uint64)
    other = (base.view(np.uint64) ^ flips).view(np.int64)

    def keys(f):
        found = [set() for _ in f]
        for key, at in simhash._keys(f):
            for k, i in zip(key.tolist(), at.tolist()):
                found[i].add(k)
        return found

    for a, b in zip(keys(base), keys(other)):
        assert any(k & ~1 in b or (not k & 1 and k | 1 in b) for k in a)


def test_near_duplicates_match_comparing_all_pairs(docs):
    got = {(r.doc_id, r.simhash % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: simhash.fingerprint((r.text or "").encode(), 4) for r in docs.collect()}
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                component[a] = component[b] = min(component[a], component[b])
    assert got == {(i, prints[i] % 2**64, component[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_repeats_match_counting_all_windows(docs, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 9000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 9000)
    rows = docs.collect()
    seen = Counter(tuple(w[i:i + 35]) for r in rows if (w := words(r.text)) for i in range(len(w) - 34))
    expected = []
    for r in rows:
        w = words(r.text)
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((r.doc_id, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    got = repeats.remove_repeats(docs)
    assert sorted((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in got.collect()) == sorted(expected)


def test_mix_meets_targets(docs):
    plan = mixing.mixing_plan(docs).collect()
    assert plan and sorted(plan) == sorted(mixing.mixing_plan(docs.repartition(5)).collect())
    for r in plan:
        assert r.size == len(words({d.doc_id: d.text for d in docs.collect()}[r.doc_id]))
        assert r.taken == r.size * len(r.positions) <= 3 * r.size and all(0 <= p <= 1 for p in r.positions)
        assert r.target <= 3 * r.source_size + 1e-6
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(sum(r.size for r in plan))


def test_a_long_document_does_not_block_shorter_ones(spark):
    """Invented sources; in some of the orders tried, the long document comes before most short ones."""
    rows = [(i, "w " * (3000 if i == 0 else 100 + i), "a") for i in range(30)] + [(i, "w " * 500, "b") for i in range(30, 34)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").cache()
    weights = spark.createDataFrame([("a", 1.0, 0.0), ("b", 1.0, 0.0)], "source string, weight double, tilt double")
    for seed in range(3):
        plan = [r for r in mixing.mixing_plan(docs, weights, seed).collect() if r.source == "a"]
        assert abs(sum(r.taken for r in plan) - plan[0].target) <= 65
        assert min(p for r in plan for p in r.positions) < 0.5


def test_transducer_equals_the_tokenizers_library(monkeypatch):
    from tokenizers import Tokenizer

    own = bpe.transducer(bpe.read_model())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    odd = ["a" * 5000, "the" * 3000, "end<|endoftext|> of", *("".join(rng.choices("etaoinshrdlu", k=3000)) for _ in range(5)),
           *("".join(map(chr, rng.choices([*range(256), 0x3000, 0x1F600, 0x301], k=400))) for _ in range(50))]
    unspaced = ["".join(rng.choices("日本語の文章,。!12\n'st", k=3000)) for _ in range(20)]
    monkeypatch.setattr(bpe, "PIECE", 50)
    for text in [t or "" for t in invented_texts()] + odd + unspaced:
        packed = b"".join(own.encode(text))
        assert array("I", packed).tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(own.decode(packed)) == text


def test_other_kinds_of_tokenizers_are_refused():
    spec = json.loads(bpe.read_model())
    for change in ({"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": {"type": "Whitespace"}},
                   {"pre_tokenizer": {**spec["pre_tokenizer"], "add_prefix_space": True}}):
        with pytest.raises(ValueError, match="not a plain byte-level BPE"):
            bpe.Transducer(json.dumps(spec | change))


def test_round_trip_gives_tokens_and_text_back(docs):
    model = bpe.read_model()
    encoded = {(r.doc_id, r.text or "", bytes(r.tokens), r.n_tokens) for r in bpe.encode(docs, model).collect()}
    assert {(r.doc_id, r.text, bytes(r.tokens), r.n_tokens) for r in bpe.round_trip(docs, model).collect()} == encoded


def test_classifier_learns_from_one_telling_passage(spark):
    """Invented documents of which the poor ones have a single passage full of marks."""
    rng = random.Random(5)
    rows = []
    for i in range(300):
        parts = [" ".join(rng.choices(["sun", "moon", "tree", "river"], k=64)) for _ in range(rng.randint(1, 5))]
        if i % 4 == 0:
            parts[rng.randrange(len(parts))] = " ".join(rng.choices(["$$$", "su|n", "##"], k=64))
        rows.append((i, " ".join(parts), int(i % 4 > 0)))
    table = spark.createDataFrame([*rows, (300, None, None), (301, "", None)], "doc_id bigint, text string, quality int")
    model = quality.train(table.where("doc_id < 200"), table)
    scored = {r.doc_id: r for r in quality.score(table, model).collect()}
    assert all(0 <= r.score <= 1 for r in scored.values())
    assert np.mean([(scored[i].score >= 0.5) == (i % 4 > 0) for i in range(200, 300)]) > 0.95


def test_gradients_match_small_steps():
    rng = np.random.default_rng(2)
    x, starts, y = rng.normal(size=(9, quality.FEATURES)), np.array([0, 1, 5]), np.array([1.0, 0, 1])
    model = quality.fit([x[:1], x[1:5], x[5:]], y, codes=3, steps=1)

    def loss() -> float:
        p = model.forward(x, starts)["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for w, g in zip(model.weights(), model.gradients(x, starts, y)):
        w.flat[0] += 1e-5
        up = loss()
        w.flat[0] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(g.flat[0], abs=1e-6)
        w.flat[0] += 1e-5


def test_rule_measures(docs):
    for r in docs.collect():
        text, w = r.text or "", words(r.text)
        lines = [x for x in text.split("\n") if words(x)]
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert rules.measures(text.encode()) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), len(lines))


def test_a_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(h * 1000 + i, f"h{h}", "short" if (i % 10 if h == 0 else i % 10 == 0) else good) for h in range(6) for i in range(100)]
    rows += [(9000, "tiny", "short"), (9001, "tiny", good), (9002, None, good)]
    judged = rules.judge(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()
    assert {r.source for r in judged if not r.base_failed and not r.kept} == {"h0"}


def test_host_rates_match_a_plain_recomputation(spark):
    """Made-up hosts whose documents break different rules, most of which do not fail a document by itself."""
    good = "\n".join(f"word{i} and more" for i in range(30))
    bad = [good + " #" * 20, "\n".join([f"line{i} of words" for i in range(8)] + ["", "same line"] * 9), "a b " * 9 + good[:90], "short", None]
    rng, rows = random.Random(3), []
    for h, share in enumerate([0.02, 0.1, 0.1, 0.15, 0.3, 0.95, 1.0]):
        for i in range(3 if h == 6 else 40 + 30 * h):
            rows.append((len(rows), f"h{h}" if h else None, rng.choice(bad) if rng.random() < share else good, "old"))
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string, host_floor string")
    judged = rules.judge(table).collect()
    assert len(judged) == len(rows)

    def broken(text):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        return (len(w) < 20 or len(again) > 0.3 * len(w) or len(re.findall(r"[#*$%&|<>]", text)) > 0.1 * len(w)
                or len(lines) - len(set(lines)) > 0.3 * len(lines) or not 3 <= sum(map(len, w)) / len(w) <= 10)

    n, failed = Counter(r[1] for r in rows), Counter(r[1] for r in rows if broken(r[2]))
    mean = sum(failed.values()) / len(rows)
    apart = sum(n[h] * (failed[h] / n[h] - mean) ** 2 for h in n)
    real = (apart - (len(n) - 1) * mean * (1 - mean)) / (len(rows) - sum(x * x for x in n.values()) / len(rows))
    strength = max(mean * (1 - mean) / real - 1, 1)
    for r in judged:
        a, b = failed[r.source] + mean * strength, n[r.source] - failed[r.source] + (1 - mean) * strength
        deviation = (a * b / ((a + b) ** 2 * (a + b + 1))) ** 0.5
        assert (r.host_rate, r.host_floor) == pytest.approx((a / (a + b), a / (a + b) - 2 * deviation))
        assert r.kept == (not r.base_failed and r.host_floor <= 0.5)
    assert {r.source for r in judged if not r.kept and not r.base_failed} == {"h5"}


def test_order_minhash_notices_order():
    rng = random.Random(4)
    text = "".join(rng.choices("abcdefghij ", k=4000))

    def like(a: str, b: str) -> float:
        return np.mean([x == y for x, y in zip(re.findall("....", order_minhash.fingerprint(a)),
                                               re.findall("....", order_minhash.fingerprint(b)))])

    assert like(text, text) == 1 and like("", "") == 1 and like("ab", "ba") < 1
    assert like(text, text[:2000] + "X" + text[2000:]) > 0.9
    assert 0.2 < like(text, text[2000:] + text[:2000]) < 0.8
    assert like(text, text[::-1]) < 0.1


def test_token_counts_match_trying_every_cut():
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -3.0, "ba": -3.5, "aba": -4.1, "▁ab": -4.0}
    counts = token_counts.Counts(pieces)

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        size = len(text[0].encode())
        found = [(best(text[1:])[0] + size * counts.per_byte, best(text[1:])[1] - size)]
        found += [(best(text[n:])[0] + p, best(text[n:])[1] - 1) for x, p in pieces.items() if text.startswith(x) and (n := len(x))]
        return max((round(s, 9), c) for s, c in found)

    for word in ("a", "ab", "abab", "baba", "abaab", "é", "aéb", "bbab", "ababab"):
        assert counts[word.encode()] == -best("▁" + word)[1]
        assert counts.long("▁" + word) == counts[word.encode()]


def test_counts_of_whole_texts(docs):
    """NULL, very long and repeated texts, next to columns named like the results."""
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "e": -2.5, "ee": -4.0, "re": -3.5, "▁the": -4.1, "un": -4.0, "w": -5.0}
    clash = docs.withColumns({"n_tokens": F.lit("old"), "N_WORDS": F.lit("old")})
    counts, found = token_counts.Counts(pieces), token_counts.count_tokens(clash, pieces).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_words, r.n_tokens) == (len(words(r.text)), sum(counts.long("▁" + w) for w in words(r.text)))


def test_odd_captures(spark):
    """No capture, captures that occur twice, an empty list, and columns named like the results."""
    shape = "url string, fetched_at timestamp, entry int, LISTED string, since int"
    day = datetime.datetime(2025, 5, 5)
    captures = spark.createDataFrame([("http://example.org/a", day, 1, "x", 2)] * 2 + [("http://example.com/", day, 1, "x", 2)], shape)
    changes = spark.createDataFrame([("example.org", True, day.date())], "entry string, listed boolean, since date")
    assert url_lists.check_urls(captures.limit(0), changes).count() == 0
    found = url_lists.check_urls(captures, changes).collect()
    assert sorted((r.url, r.entry or "", r.listed, r.since) for r in found) == [
        ("http://example.com/", "", False, 2)] + [("http://example.org/a", "example.org", True, 2)] * 2
    assert {r.listed for r in url_lists.check_urls(captures, changes.limit(0)).collect()} == {False}


def test_quality_of_documents_never_learned_from(spark, small_root):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_root}/labels.parquet").collect()}
    found = quality.document_quality(spark, small_root).collect()
    assert len(found) == spark.read.parquet(f"{small_root}/documents.parquet").count()
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3)
    assert np.mean([r.predicted == labels[r.doc_id] for r in found if r.held_out and labels.get(r.doc_id) is not None]) > 0.9


def test_urls_are_judged_by_the_list_of_their_day(spark):
    changes = spark.sql("""SELECT * FROM VALUES ('example.org', true, DATE'2025-01-10'), ('example.org', false, DATE'2025-02-01'),
        ('shop.example.com/sale/', true, DATE'2025-01-01'), ('example.org', true, DATE'2025-03-01'), (NULL, true, DATE'2025-01-01'),
        ('Example.net/Shop/', true, DATE'2025-01-01')
        AS t(entry, listed, since)""")
    cases = [("http://a.example.org/x", "2025-01-09", None), ("http://A.Example.org:80/x", "2025-01-10", "example.org"),
             ("http://example.org", "2025-01-31", "example.org"), ("http://example.org", "2025-02-01", None),
             ("https://example.org/?q", "2026-01-01", "example.org"), ("http://notexample.org/", "2025-01-15", None),
             ("http://shop.example.com/sale/1?x", "2025-05-05", "shop.example.com/sale/"),
             ("http://shop.example.com/sales/1", "2025-05-05", None), (None, "2025-05-05", None), ("no url", "2025-05-05", None),
             ("http://example.org/" + "a/" * 5000, "2025-01-15", "example.org"), ("http://example.org", None, None),
             ("http://EXAMPLE.net/Shop/x", "2025-05-05", "example.net/Shop/"), ("http://example.net/shop/x", "2025-05-05", None)]
    captures = spark.createDataFrame([(i, u, d) for i, (u, d, _) in enumerate(cases)], "id int, url string, day string").select(
        "id", "url", F.to_timestamp("day").alias("fetched_at"))
    found = {r.id: r.entry for r in url_lists.check_urls(captures, changes).collect()}
    assert found == {i: e for i, (_, _, e) in enumerate(cases)}


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    """Invented files around short licence notices."""
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [("a/LICENSE", mit, "MIT", "notice"), ("a/x.txt", "prose", "MIT", "directory"), ("a/b/c/y.txt", None, "GPL-3.0", "directory"),
             ("a/b/COPYING", f"first\n{gpl}\nlast", "GPL-3.0", "notice"), ("a/b/z.txt", f"# {mit}\nprose", "MIT", "notice"),
             ("q.txt", "public version 3 of general prose that goes on and on", None, None), ("ab/q.txt", "", None, None)]
    found = licences.scan_licences(spark.createDataFrame([f[:2] for f in files], "path string, text string"))
    assert {tuple(r)[:3] for r in found.collect()} == {(p, x, o) for p, _, x, o in files}


def test_a_notice_counts_inside_a_longer_sentence(spark):
    """Ordinary words weigh little because many lines have them. All files are invented."""
    prose = "\n".join(["it is what you like and you may use it as it is"] * 300 + ["a general style is public"] * 20)
    files = [("a.txt", "It is released under the MIT License, and you may use it as you like."), ("b.txt", prose)]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: r.licence for r in found.collect()} == {"a.txt": "MIT", "b.txt": None}


def test_licences_come_from_headers_and_full_texts(spark):
    """Invented files with standard licence wordings, wrapped anew and commented."""
    def text(name, width=0, mark=""):
        whole = (licences.TEXTS / f"{name}.txt").read_text("utf-8")
        return "\n".join(mark + x for x in (textwrap.wrap(whole, width) if width else whole.split("\n")))

    code = "\nimport os\n\ndef main():\n    return os.getcwd()\n" * 9
    owner = "Copyright (c) 2020 Some Body\n\n"
    files = [(f"{x}.py", f"# {owner}{text(f'{x}.header', 60, '# ')}\n{code}", x, "notice")
             for x in ("AGPL-3.0", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")]
    files += [(f"{x}/LICENSE", owner + text(x), x, "notice") for x in ("BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "MIT", "MPL-2.0")]
    files += [("MIT/a.c", code, "MIT", "directory"), ("b.c", f"/*\n{text('BSD-3-Clause', 90, ' * ')}\n */{code}", "BSD-3-Clause", "notice"),
              ("MIT/own/LICENSE.txt", "You may look at this, but all rights stay with its owner.", None, None),
              ("MIT/own/a.c", code, None, None), ("MIT/tool/license_check.py", code, "MIT", "directory"),
              ("MIT/tool/a.c", code, "MIT", "directory")]
    found = licences.scan_licences(spark.createDataFrame([f[:2] for f in files], "path string, text string"))
    assert {tuple(r)[:3] for r in found.collect()} == {(p, x, o) for p, _, x, o in files}


def test_empty_tables_give_empty_results(empty):
    model = bpe.read_model()
    for result in (simhash.near_duplicates(empty), repeats.remove_repeats(empty), mixing.mixing_plan(empty), mixing.mix_sources(empty),
                   bpe.decode(bpe.encode(empty, model), model), rules.judge(empty), order_minhash.fingerprints(empty),
                   quality.score(empty, quality.train(empty, empty.selectExpr("doc_id", "1 AS quality"))),
                   token_counts.count_tokens(empty, {"a": -1.0}), licences.scan_licences(empty.selectExpr("source AS path", "text"))):
        assert result.count() == 0


def test_output_columns_replace_clashing_ones(docs):
    clash = docs.withColumn("n_words", F.lit("old")).withColumn("SCORE", F.lit("old")).withColumn("tokens", F.lit("old"))
    assert dict(repeats.remove_repeats(clash).dtypes)["n_words"] == "bigint"
    assert [t for c, t in bpe.encode(clash, bpe.read_model()).dtypes if c == "tokens"] == ["binary"]
    assert "SCORE" not in quality.score(clash, quality.train(docs, docs.selectExpr("doc_id", "1 AS quality"))).columns


def test_columns_named_like_inner_ones_pass_through(docs):
    """Every operator on documents that have columns of names it uses itself."""
    names = ["group", "bucket", "entries", "hashes", "s", "i", "at", "size", "slice", "end", "copies", "target", "n", "failed",
             "node", "component", "key", "fingerprints", "row", "host", "digest", "passages", "doc", "part"]
    extra = docs.withColumns({n: F.lit("own") for n in names})
    model, labels = bpe.read_model(), docs.selectExpr("doc_id", "1 AS quality")
    for result in (simhash.near_duplicates(extra), simhash.drop_near_duplicates(extra), repeats.remove_repeats(extra),
                   mixing.mix_sources(extra), bpe.encode(extra, model), bpe.round_trip(extra, model), rules.judge(extra),
                   order_minhash.fingerprints(extra), quality.score(extra, quality.train(docs, labels)),
                   token_counts.count_tokens(extra, {"a": -1.0}), licences.scan_licences(extra.withColumnRenamed("source", "path"))):
        rows = result.collect()
        assert rows and {r[n] for r in rows for n in names if n in result.columns} <= {"own"}


def test_mix_counts_every_row_for_itself(spark):
    """Rows with NULL ids, with one id for different texts, and rows repeated as a whole."""
    rows = [(None, "a b c", "x")] * 2 + [(None, "d e f", "x"), (1, "g h i", "x"), (1, "j k l", "x"), (2, None, "x"), (3, "m n o", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("x", 5.0, 0.0), (None, 1.0, 0.0)], "source string, weight double, tilt double")
    mixed = mixing.mix_sources(docs, weights).where("text IS NOT NULL")
    assert Counter((r.doc_id, r.text, r.source) for r in mixed.collect()) == Counter(r for r in rows if r[1])


def test_tokens_follow_the_order_of_training(spark, scratch, small_root):
    """Written and read in several files, as the pipeline does between its stages."""
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    mixed = corpus_pipeline.mix_by_weight(spark, docs, small_root)
    planned = [(r.doc_id, r.position) for r in mixed.collect()]
    assert planned == sorted(planned, key=lambda x: x[1]) and len(planned) > len({i for i, _ in planned})
    folder = f"{scratch}/order-{random.random()}"
    mixed.repartition(5).write.parquet(folder)
    tokens = corpus_pipeline.to_tokens(spark, spark.read.parquet(folder), small_root).sort("position", "doc_id")
    assert [(r.doc_id, r.position) for r in tokens.collect()] == planned


def test_pipeline_keeps_columns_and_round_trips(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").withColumn("group", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert [c for c in stage(spark, docs, small_root).columns if c != "position"] == docs.columns
    result = corpus_pipeline.run(spark, small_root).collect()
    assert result and all(r.intact and len(r.tokens) == 4 * r.n_tokens for r in result)
