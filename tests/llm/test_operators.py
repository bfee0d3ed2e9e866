"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

import corpus_pipeline
from collision_analytics.llm import (
    decontamination,
    language,
    license_scan,
    line_chunks,
    near_duplicates,
    nearest,
    packing,
    quality,
    tokens,
    url_rules,
    warc,
)
from collision_analytics.llm.queries import tokenizer_file
from collision_analytics.workspace import run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"


def prose(seed: int, words: int = 60) -> str:
    chosen = random.Random(seed)
    syllables = ["ba", "ko", "ri", "tu", "ne", "sol", "mi"]
    return " ".join("".join(chosen.choices(syllables, k=chosen.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    """Rows with the given texts, and two columns whose names operators use themselves."""
    rows = [(k, text, "xx", None, 0, "own", None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD = [None, "", " \n\n ", "12 34!", "É", "one", "one", prose(1, 30_000), "\n".join(["same line"] * 50), prose(2), prose(2)]


@pytest.mark.parametrize("texts", [ODD, []], ids=["odd", "empty"])
def test_every_operator_takes_odd_and_empty_tables(spark, texts):
    docs, count = documents(spark, texts), len(texts)
    statistics = quality.text_statistics(docs)
    trees = quality.fit(statistics.selectExpr("statistics", "1 as label"))
    assert [r.score for r in quality.score(statistics, trees).collect()] == [0.5] * count
    found = language.identify(docs, language.fit(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == (["und"] * 4 + ["xx"] * 7 if texts else [])
    shorter = line_chunks.remove_repeated_chunks(docs)
    assert shorter.columns == [*docs.columns, "removed_lines"] and shorter.count() == count
    groups = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in groups] == ([0, 1, 2, 3, 4, 5, 5, 7, 8, 9, 9] if texts else [])
    assert license_scan.scan(docs).count() == count
    items = spark.createDataFrame([(1, prose(2)), (None, "one"), (3, None)], "item_id long, text string")
    hit = {r.doc_id: r.n_hit for r in decontamination.find_matches(docs, items).collect()}
    assert {k for k, n in hit.items() if n} == ({5, 6, 9, 10} if texts else set())
    assert decontamination.find_matches(docs, items.limit(0)).where("n_hit > 0").count() == 0
    pieces = tokens.token_pieces(docs, tokenizer_file(), 4096, 2).drop("ids").checkpoint()
    assert packing.pack(pieces, 4096).select("doc_id").distinct().count() == count
    for name, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, docs, "").columns == docs.columns, name


def assert_groups_equal_brute_force(spark, texts):
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_equal_brute_force(spark):
    chosen, texts = random.Random(3), []
    for base in range(12):
        words = prose(base + 100, 80).split()
        for _ in range(chosen.randint(1, 14)):
            copy = [w if chosen.random() > 0.025 else "new" + str(chosen.random()) for w in words]
            texts.append(" ".join(copy).title() if chosen.random() < 0.3 else " ".join(copy))
    assert_groups_equal_brute_force(spark, texts)


def test_groups_are_looked_for_again_only_after_new_links(spark, monkeypatch):
    searches, search = [], near_duplicates._groups
    monkeypatch.setattr(near_duplicates, "_groups", lambda links: searches.append(links) or search(links))
    text = " ".join(f"word{k}" for k in range(40))
    docs = documents(spark, [text, f"{text} more", "nothing like the others at all"])
    found = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [found[0].doc_id, found[0].doc_id, found[2].doc_id]
    assert len(searches) == 1


def test_short_texts_join_longer_ones_that_continue_them(spark):
    texts = []
    for base in range(60):
        words = prose(base + 1000).split()
        texts += [" ".join(words[:36]), " ".join(words[:46])]
        texts += [" ".join([*words[:-1], f"end{k}"]) for k in range(3 if base % 2 else 20)]
    assert_groups_equal_brute_force(spark, texts)


def test_matches_equal_a_plain_search(spark):
    items = [prose(7, 25), "ba ko ri", prose(8, 10)]
    texts = [f"{prose(k)} {items[k % 3].upper()}, {prose(k + 50)}" for k in range(9)] + [prose(9)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in decontamination.find_matches(documents(spark, texts), table).collect():
        words, hit = re.findall("[a-z0-9]+", row.text.lower()), set()
        for item in items:
            parts = item.split()
            for k in range(max(1, len(parts) - 9)):
                window = parts[k : k + 10]
                places = range(len(words) - len(window) + 1)
                hit |= {p + i for p in places if words[p : p + len(window)] == window for i in range(len(window))}
        assert (row.n_words, row.n_hit) == (len(words), len(hit))


def test_chunks_repeated_in_later_documents_go(spark):
    passage = [prose(k, 12) for k in range(30)]
    texts = ["\n".join([prose(91), *passage]), "\n".join([prose(92), prose(93), *passage, prose(94)]), "\n".join(passage[:1])]
    rows = line_chunks.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[2].text == texts[2]
    assert rows[1].removed_lines >= 15
    left = rows[1].text.split("\n")
    assert {prose(92), prose(93), prose(94)} <= set(left) and len(left) + rows[1].removed_lines == 33


@pytest.mark.parametrize("lines", [1, 2, 3, 5])
def test_short_passages_go_whole_from_later_documents(spark, lines):
    texts, expected = [], []
    for k in range(12):
        sentences = [prose(100 * k + j, 10 + k % 3 * 5) + "." for j in range(5)]
        rows = [" ".join(sentences[j::lines]) for j in range(lines)]
        own = [prose(5000 + 4 * k + j, 20) + "." for j in range(4)]
        texts += ["\n".join([own[0], *rows, own[1]]), "\n".join([own[2], *rows, own[3]])]
        expected += [texts[-2], f"{own[2]}\n{own[3]}"]
    found = line_chunks.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == expected
    assert [r.removed_lines for r in found] == [0, lines] * 12


def test_passages_inside_lines_go_and_short_lines_stay(spark):
    passage, line = " ".join(prose(k, 13) + "." for k in range(4)), prose(50, 20)
    texts = [f"{passage}\n\n{line}", f"One. {passage} Two.\n{line}\nThree.", "\n".join(["same line"] * 60), None]
    found = line_chunks.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], f"One. Two.\n{line}\nThree.", "same line\nsame line", None]


def test_token_ids_equal_the_tokenizers_own(spark):
    whole, chosen = Tokenizer.from_file(tokenizer_file()), random.Random(5)
    letters = "ab'SstT.!1 \n\té́ΣσKİ<|>\x1c\xa0½_漢"
    texts = ["".join(chosen.choices(letters, k=chosen.randint(0, 40))) for _ in range(500)] + ["<|endoftext|> don't"]
    ids, at = tokens.WordTokenizer(tokenizer_file()).ids(pa.array(texts), 2)
    for k, text in enumerate(texts):
        assert ids[at[k] : at[k + 1]].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_packing_places_every_piece_once(spark):
    texts = [prose(k, 5 + 90 * (k % 7)) for k in range(60)]
    pieces = tokens.token_pieces(documents(spark, texts), tokenizer_file(), 512, 2).checkpoint()
    rows, filled, whole = packing.pack(pieces, 512).collect(), {}, Tokenizer.from_file(tokenizer_file())
    for row in rows:
        ids = np.array([*whole.encode(texts[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert row.ids == ids[row.start : row.start + row.length].tobytes() and row.doc_tokens == len(ids)
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in filled.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert sum(row.length for row in rows) > 0.9 * 512 * len(filled)
    assert len(rows) == pieces.count()


def test_longest_rule_wins_and_rare_tokens_miss_none(spark):
    rules = [url_rules.Rule("net/"), url_rules.Rule("example.net/en/", allow=True), url_rules.Rule("*/login/*")]
    urls = {
        "http://A.Example.NET/en/1?x": ("example.net/en/", "allow"),
        "http://example.net/de": ("net/", "block"),
        "http://notexample.net": (None, "allow"),
        "https://a.org/x/LOGIN/y": (None, "block"),
        "nothing": (None, "allow"),
        None: (None, "allow"),
    }
    rows = url_rules.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in rows} == urls


def test_verdicts_equal_trying_every_rule(spark):
    chosen, sites = random.Random(8), ["net/", "example.net/en/", "b.example.net/", "org/x/login/", "example.org/x"]
    rules = [url_rules.Rule(site, allow=k % 2 == 1) for k, site in enumerate(sites)]
    patterns = [url_rules.Rule("*/login/*"), url_rules.Rule("*/x*en/*", allow=True), url_rules.Rule("*cart*")]
    hosts, parts = ["example.net", "b.example.net", "a.b.Example.net", "net", "xnet", "example.org", "org"], ["en", "x", "LOGIN", "cart1", "xen"]
    urls = [f"http://{chosen.choice(hosts)}/{'/'.join(chosen.choices(parts, k=chosen.randint(0, 4)))}{chosen.choice(['', '/', '?en/'])}" for _ in range(400)]

    def fits(site: str, host: str, path: str) -> bool:
        own, _, start = site.partition("/")
        return f".{host}".endswith(f".{own}") and path.startswith(f"/{start}")

    for row in url_rules.judge(spark.createDataFrame([(u,) for u in urls], "url string"), [*rules, *patterns]).collect():
        host, path = row.url.split("?")[0].removeprefix("http://").lower().split("/", 1)
        exact = "/" + row.url.split("?")[0].removeprefix("http://").split("/", 1)[1]
        found = max((r for r in rules if fits(r.site, host, exact)), key=lambda r: len(r.site), default=None)
        text = f"{host}/{path}"
        after_x = text.find("/x") >= 0 and "en/" in text[text.find("/x") + 2 :]
        by_pattern = [r for r, fit in zip(patterns, ("/login/" in text, after_x, "cart" in text)) if fit]
        first = found or max(by_pattern, key=lambda r: len(r.site), default=None)
        assert (row.rule, row.verdict) == (found and found.site, "allow" if not first or first.allow else "block"), row.url


def test_license_phrases_and_reworded_notices(spark):
    reworded = license_scan.TEMPLATES["mit"].replace("hereby ", "").title()
    texts = ["MIT License, mit-license. x CC BY", f"a\n{reworded}.\nb", "summit license", None]
    rows = license_scan.scan(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_places, r.first_word, r.last_word) for r in rows[::2]] == [(7, 3, 0, 5), (2, 0, None, None)]
    assert [r.all_labels for r in rows] == [["cc-by", "mit"], ["mit"], [], []]
    assert rows[1].n_places == 0 and 0.8 <= rows[1].score < 1


def test_nearest_finds_most_and_ranks_ties_by_key(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[5:9] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest.nearest(table, table.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 3000, 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 600 and len(found) == 600
    assert [r.vec_id for r in found if r.query_id == 0][:4] == [5, 6, 7, 8]


def test_few_votes_prune_most_vectors_and_find_most_neighbours():
    vectors = np.random.default_rng(2).standard_normal((20_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, hits, compared = vectors[::400], 0, 0
    forest = nearest.PrefixForest(vectors, 64)
    for query, near in zip(queries, forest.candidates(queries, 4 * len(vectors), 6, 81)):
        hits += len(np.intersect1d(near, np.argsort(vectors @ query)[-21:]))
        compared += len(near)
    assert hits >= 0.9 * 21 * len(queries) and compared <= 0.4 * len(vectors) * len(queries)


def test_few_or_no_vectors_are_all_neighbours(spark):
    for count in (0, 1, 12):
        table = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(count)], "vec_id long, embedding array<double>")
        found = nearest.nearest(table, table, k=20).orderBy("query_id", "rank").collect()
        assert [(r.query_id, r.vec_id) for r in found if r.query_id] == [
            (q, v) for q in range(1, count) for v in reversed(range(count)) if v != q
        ]


def test_archives_return_every_payload(spark):
    payloads = ["x" * 200, "é" * 70, "x" * 200, "", "short", "short", "x" * 200]
    pages = spark.createDataFrame([(k, None, p) for k, p in enumerate(payloads)], "page_id long, url string, payload string")
    folder = run_dir(spark, "warc")
    packages = warc.write_packages(warc.mark_revisits(pages), folder)
    rows = {r.page_id: r for r in warc.read_packages(packages, folder).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {0: None, 1: None, 2: 0, 3: None, 4: None, 5: None, 6: 0}
    for k, row in rows.items():
        assert row.payload_bytes == len(payloads[k].encode())
        assert (row.payload is None) if row.refers_to is not None else row.payload.decode() == payloads[k]


def test_directories_with_zip64_records_are_read(tmp_path):
    import zipfile

    path = os.path.join(tmp_path, uuid.uuid4().hex)
    with zipfile.ZipFile(path, "w") as package:
        with package.open("big", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
    with fs.LocalFileSystem().open_input_file(path) as file:
        start, size = warc.zip_members(file)["big"]
        assert file.read_at(size, start) == b"stored bytes"
