"""The document operations against brute-force versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from proxiloc.llm import byte_pairs, near_vectors, quality_model, queries, similar_sets
from proxiloc.llm.hash_shards import assign_shards
from proxiloc.llm.page_text import render_pages, visible_text
from proxiloc.llm.pseudonyms import Permutation, Pseudonyms, luhn_digit, pseudonymize
from proxiloc.llm.quality_rules import apply_quality_rules
from proxiloc.llm.repeated_passages import without_repeated_passages
from proxiloc.llm.similar_sets import similar_documents
from proxiloc.llm.source_mix import mix_sources, sampled_copies
from proxiloc.llm.tables import connected_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns whose names the operations use themselves must pass through or do no harm.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, family long, ids_ string, anchor long, key long"


def varied(words: list[str], changes: int, seed: int) -> str:
    out, draw = list(words), np.random.default_rng(seed)
    for i in draw.integers(0, len(words), changes):
        out[i] = f"changed{draw.integers(1000)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = np.random.default_rng(3)
    pool = [f"w{i}" for i in range(300)]
    base = [str(x) for x in draw.choice(pool, 120)]
    passage = " ".join(str(x) for x in draw.choice(pool, 60))
    made = [None, "", "  \n ", "one", "One", "one two", "a b " * 200, "x" * 30_000, "日本 語 " * 30, passage]
    made += [varied(base, n % 9, n) for n in range(40)] + [" ".join(base)] * 4
    made += [" ".join([*map(str, draw.choice(pool, 30)), passage, *map(str, draw.choice(pool, 30))]) for _ in range(6)]
    return made + [" ".join(str(x) for x in draw.choice(pool, n)) for n in (5, 19, 20, 21, 400, 6000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    langs, sources = ["en", None, "de"], ["a", "b", None, "a", "a"]
    rows = [(i * 7 % 1000, x, langs[i % 3], sources[i % 5], None, 1, 2, "z", 3, 4) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_connected_groups_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, x) for x in range(6, 40)] + [(1, 1), (2, 1), (1, 2)]
    found = {r["node"]: r["group"] for r in connected_groups(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 1: 1, 2: 1}


@pytest.mark.parametrize(("words", "percent", "lower", "block"), [(3, 90, True, 1024), (5, 80, False, 1024), (5, 80, False, 6)])
def test_similar_documents_equal_all_pairs(documents, monkeypatch, words, percent, lower, block):
    monkeypatch.setattr(similar_sets, "BLOCK_DOCUMENTS", block)  # the small one splits families
    given = {r["doc_id"]: r["text"] for r in documents.collect()}
    sets = {}
    for doc, text in given.items():
        found = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)} if lower else {}))
        size = min(words, len(found))
        sets[doc] = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    found = by_id(similar_documents(documents, words, percent, lower))
    assert {doc: (r["n_shingles"], r["component_id"]) for doc, r in found.items()} == {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_common_shingles_are_counted_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "COMMON_OF", 10)  # of 60 documents, 21 make a shingle common
    often, seldom = "a b c d e", "f g h i j"
    rows = [(i, f"{often if i < 21 else ''}\n{seldom if i >= 40 else ''}\nown{i}") for i in range(60)]
    packed = similar_sets.common_shingles(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 5, False)
    common = np.flatnonzero(np.unpackbits(packed))
    assert common.tolist() == (similar_sets.shingles(often, 5, False) % np.uint64(similar_sets.COUNTERS)).tolist()


def test_repeated_passages_equal_a_scan_in_order(documents):
    seen, expected = set(), {}
    for doc, text in sorted((r["doc_id"], r["text"]) for r in documents.collect()):
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        expected[doc] = (" ".join(w for w, k in zip(words, keep, strict=True) if k), len(words), keep.count(False))
    found = by_id(without_repeated_passages(documents))
    assert {doc: (r["kept_text"], r["n_words"], r["n_removed"]) for doc, r in found.items()} == expected
    assert sum(n for _, _, n in expected.values()) > 1000


def test_quality_measures_equal_a_count_per_document(documents):
    found = by_id(apply_quality_rules(documents))
    for row in documents.collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        expected = [len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)), len(repeated)]
        got = found[row["doc_id"]]
        assert [got[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == expected
        assert got["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got["base_failed"] and got["kept"])


def test_quality_rules_adapt_to_their_group(spark):
    # Made-up texts: symbols are common in one source and rare in the other.
    def row(i, source, symbols):
        return i, " ".join(f"w{i}x{k}" + ("#" if k < symbols else "") for k in range(60)), "en", source

    rows = [row(i, "code", 40 + i % 5) for i in range(150)] + [row(1000 + i, "prose", i % 2) for i in range(150)] + [row(5000, "prose", 42)]
    found = by_id(apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [doc for doc, r in found.items() if not r["kept"]] == [5000]


def test_quality_rules_reject_texts_of_single_letters(spark):
    # Made-up texts: prose of words of usual lengths, and varied letters that stand alone.
    draw = np.random.default_rng(8)
    prose = [" ".join("abcdefghijkl"[:n] + str(draw.integers(10)) for n in draw.integers(1, 8, 300)) for _ in range(150)]
    letters = " ".join(chr(x) for x in draw.integers(0x61, 0x250, 200))
    rows = [(i, x, "en", "a") for i, x in enumerate([*prose, letters])]
    found = by_id(apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert not found[150]["base_failed"]
    assert [doc for doc, r in found.items() if not r["kept"]] == [150]


def test_mix_targets_and_copies(spark, documents):
    found = sampled_copies(documents).collect()
    assert found == sampled_copies(documents.repartition(2)).orderBy("doc_id").collect() or sorted(found) == sorted(sampled_copies(documents.repartition(2)).collect())
    sizes, targets, taken = {}, {}, Counter()
    for r in found:
        sizes[r["source"]], targets[r["source"]] = r["source_size"], r["target"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weights = dict(zip(order, [3, 1, 2], strict=True))
    expected, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weights[x] for x in open_)
        above = {x for x in open_ if level * weights[x] > 2 * sizes[x]}
        if not above:
            expected |= {x: level * weights[x] for x in open_}
            break
        for x in above:
            expected[x] = 2 * sizes[x]
            left -= expected[x]
        open_ -= above
    assert targets == pytest.approx(expected)
    longest = max(r["size"] for r in found)
    assert all(abs(taken[x] - targets[x]) <= longest for x in order)
    assert mix_sources(documents).count() == sum(r["copies"] for r in found)
    assert mix_sources(documents).columns == documents.columns


def test_shards_are_the_largest_that_fit(documents):
    found = assign_shards(documents, 3000).collect()
    assert len(found) == documents.count()
    total = Counter()
    for r in found:
        for n in range(len(r["shard"]) + 1):
            total[r["shard"][:n]] += r["bytes"]
    for shard, rows in Counter(r["shard"] for r in found).items():
        assert total[shard] <= 3000 or rows == 1
        assert not shard or total[shard[:-1]] > 3000
    assert {r["shard_bytes"] for r in found} == {total[r["shard"]] for r in found}


def test_rows_of_one_key_share_a_shard_only_while_they_fit(spark):
    rows = [(1, "x" * 10)] * 50 + [(2, "y")] * 40 + [(None, "z" * 9)] * 60 + [(4, "w" * 300)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 100).collect()
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["bytes"]
    assert len(found) == len(rows)
    assert all(r["shard_bytes"] == sizes[r["shard"]] and (r["shard_bytes"] <= 100 or r["shard_rows"] == 1) for r in found)
    assert len({r["shard"] for r in found if r["doc_id"] == 2}) == 1
    assert 5 <= len({r["shard"] for r in found if r["doc_id"] == 1}) <= 20


def test_tokens_equal_the_tokenizer_library_and_decode(documents):
    path = queries.ranks_path()
    vocabulary = byte_pairs.Vocabulary(byte_pairs.read_ranks(path))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    for r in byte_pairs.decode(byte_pairs.encode(documents, path), path).collect():
        assert r["ids"] == library.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    odd = ["<|endoftext|>", "a b \t\n", "👩‍🚀 naïve", "ab" * 180, "ß" * 190, "don't  'll"]
    assert [x.tolist() for x in vocabulary.encode(odd)] == [library.encode_ordinary(x) for x in odd]
    with pytest.raises(ValueError):
        vocabulary.decode([np.array([60_000])])


def test_permutation_covers_every_size_once():
    for size in (1, 2, 3, 10, 97, 1000):
        assert sorted(Permutation(b"k")(i, size, "x") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_format_links_and_invalid_numbers(spark):
    # Made-up personal values.
    card = "411111111111111" + luhn_digit("411111111111111")
    text = f"a.b@mail.example.com {card} 4111-1111-1111-1111 10.1.2.3 2024-02-29 +1 (212) 555-0100 078-05-1120 token = 'abcdef0123456789'"
    new, found = Pseudonyms(b"k").rewrite(text)
    assert [x["kind"] for x in found] == ["email", "card", "card", "ip", "date", "phone", "ssn", "secret"]
    again = Pseudonyms(b"k").rewrite(new)[1]
    assert [x["kind"] for x in again] == [x["kind"] for x in found]
    parts = new.split(" ")
    assert parts[1] == parts[2].replace("-", "") and parts[1] != card
    assert Pseudonyms(b"other").rewrite(text)[0] != new
    kept = "4111111111111112 999.1.1.1 2023-02-30 1234567 000-12-3456"
    assert Pseudonyms(b"k").rewrite(kept) == (kept, [])
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, text, None)], "doc_id long, text string, kind string")
    assert {r["doc_id"]: (r["text"], r["kind"]) for r in pseudonymize(rows, b"k").collect()} == {1: (None, "x"), 2: ("", "y"), 3: (new, None)}


@pytest.mark.parametrize(
    "phone",
    # Made-up numbers in common notations.
    ["415-555-0134", "415.555.0134", "415 555-0134", "1-800-555-0134", "030 12345678", "030/12345678", "(030) 12345678", "0171-1234567", "020 7946 0018", "044 668 18 00", "06 12 34 56 78", "06.12.34.56.78"],
)
def test_national_phone_numbers_get_pseudonyms(phone):
    new, found = Pseudonyms(b"k").rewrite(f"Call {phone}, or 12 times.")
    assert found == [{"kind": "phone", "start": 5, "length": len(phone)}]
    assert phone not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {phone}, or 12 times.")
    assert Pseudonyms(b"k").rewrite(new)[1] == found


def test_phone_numbers_stay_linked_and_other_numbers_stay():
    # Made-up numbers: one in four notations, then numbers that are no phone numbers.
    new = Pseudonyms(b"k").rewrite("415-555-0134|(415) 555-0134|+1 415 555 0134|1.415.555.0134")[0]
    assert len({re.sub(r"\D", "", x)[-10:] for x in new.split("|")}) == 1
    kept = "115-555-0134 911-555-0134 415-155-0134 415-555-01345 01 02 03 04 05 06 07 0.12345678 05-06-2023 030 12345 2-415-555-0134 09:30 10-11"
    assert Pseudonyms(b"k").rewrite(kept) == (kept, [])


def test_pages_show_visible_text_only(spark):
    html = """<head><title>t</title><style>p{}</style></head><p>One <b>two</b>
    three<br>four<p hidden>no<div style="display: none">no</div><ul><li>a<li>b<ol><li>c</ol></ul>
    <table><tr><th>Name<th>Qty<tr><td>apple pie<td>2<tr><td>x<td>10</table>end &amp; &copy;<script>"</p>"</script>"""
    assert visible_text(html) == "One two three\nfour\n\n- a\n- b\n  1. c\n\nName       Qty\napple pie  2\nx          10\n\nend & ©"
    for odd in ("<" * 50_000, "<a " * 50_000, "<p>" * 20_000, "<!--" * 20_000, "<table><tr><td>" * 2_000, '<a href="'):
        assert visible_text("x" + odd).startswith("x")
    rows = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p>a")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in render_pages(rows).collect()} == {1: "", 2: "", 3: "a"}


def test_pages_show_the_text_of_drawings():
    drawing = """<svg><title>no</title><defs><text>no</text></defs><style/><desc/>no""" + "<path d='M0 0'/>" * 300 + """
    <g><text x="1">Jan<desc>no</desc></text><text>Feb <tspan>2020</tspan></text><text display="none">no</text></g></svg>"""
    assert visible_text(f"<p>Sales{drawing} up<p>a<svg> <path/> </svg>b") == "Sales Jan Feb 2020 up\n\nab"


def test_nearest_vectors_find_most_and_order_ties(spark):
    draw = np.random.default_rng(5)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(3000, 16))]
    vectors[100:400] = [vectors[50]] * 300
    odd = [None, [0.0] * 16, [float("nan"), *[1.0] * 15], [None, *[1.0] * 15], [1.0] * 3, []]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, list string")
    found: dict[int, list] = {}
    for r in near_vectors.nearest_vectors(rows, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    matrix, hits = np.array(vectors), 0
    assert sorted(found) == list(range(0, 3000, 50))
    for query, got in found.items():
        scores = near_vectors.cosines(matrix[query], matrix)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        hits += len({i for i, _ in got} & set(best))
        assert all(score == scores[i] for i, score in got) and len(got) == 5
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[100]] == [50, 101, 102, 103, 104]
    few = near_vectors.nearest_vectors(rows.where("vec_id in (0, 1, 2)"), "vec_id = 0").collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]


def test_quality_network_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = queries.document_quality(spark, folder)
    right, total, low, high = scored.where("held_out").join(labels, "doc_id").agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert right >= 0.97 * total and 0 <= low < high <= 1
    model = quality_model.QualityModel.fresh()
    assert 0 <= model.score(None) == model.score(b"") <= 1
    long = b"ab cd " * 60_000 + b"###"
    assert np.allclose(model.strongest(long)[0], np.maximum(model.strongest(long[: 1 << 18])[0], model.strongest(long[(1 << 18) - 8 :])[0]), atol=1e-5)


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.fit_quality_model(none, labels)
    assert quality_model.score_quality(documents.where("text is null"), model).first()["score"] == 0.5
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        similar_documents(none), without_repeated_passages(none), apply_quality_rules(none), sampled_copies(none), mix_sources(none),
        assign_shards(none, 10), pseudonymize(none, b"k"), byte_pairs.encode(none, queries.ranks_path()),
        quality_model.score_quality(none, model), near_vectors.nearest_vectors(vectors, "true"), render_pages(spark.createDataFrame([], "html string")),
    ]
    assert [x.count() for x in results] == [0] * len(results)


def test_kept_digest_matches_duckdb(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    # A document without a repeated passage keeps all its words.
    sql = f"SELECT doc_id, sha256(array_to_string(regexp_extract_all(text, '[^ \\t\\n\\x0B\\f\\r]+'), ' ')) FROM read_parquet('{folder}/documents.parquet')"
    whole = dict(duckdb.connect().execute(sql).fetchall())
    for r in queries.documents_without_repeats(spark, folder).where("n_removed = 0").collect():
        assert r["kept_sha256"] == whole[r["doc_id"]]
    assert hashlib.sha256(b"").hexdigest() != next(iter(whole.values()))


def test_vector_scan_reads_part_of_the_columns_and_keeps_the_nearest():
    draw = np.random.default_rng(3)
    vectors = near_vectors._unit(draw.normal(size=(3000, 64)))
    queries = vectors[:40]
    apart = ((queries[:, None] - vectors[None]) ** 2).sum(2)
    sixth = np.sort(apart, 1)[:, 5]
    for beat in (sixth, np.full(40, np.inf)):
        row, place, looked = near_vectors.scan(queries, beat, vectors, 6)
        kept = set(zip(row.tolist(), place.tolist(), strict=True))
        near = [(i, j) for i in range(40) for j in np.flatnonzero(apart[i] <= sixth[i])]
        assert sum(pair in kept for pair in near) >= 0.95 * len(near)
        if beat is sixth:
            assert looked < 0.65 * 40 * vectors.size
            assert all(apart[i, j] <= sixth[i] + 1e-8 for i, j in kept)
