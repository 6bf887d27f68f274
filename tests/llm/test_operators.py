"""Each training-data operator on small tables built here; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from martflow.llm import benchmark_leaks, jobs, line_duplicates, near_duplicates, page_text, personal_data, quality, scoring, tokens, tool_calls, top_vectors

rng = random.Random(5)
VOCABULARY = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(3000)]


def prose(seed: int, size: int = 120) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(VOCABULARY) for _ in range(size))


def docs(spark, rows):
    """Documents with extra columns whose names operators use inside."""
    schema = "doc_id long, text string, word string, band int, n long, key string, size int, role string"
    return spark.createDataFrame([(i, t, "x", 1, 2, "k", 3, "r") for i, t in rows], schema)


def edited(text: str, every: int) -> str:
    return " ".join("edited" if i % every == every // 2 else w for i, w in enumerate(text.split(" ")))


ODD = [(900, None), (901, ""), (902, " \n "), (903, "!?"), (904, "one"), (905, "long " * 20_000)]


def test_near_duplicates_match_exact_and_edited_copies(spark):
    base = prose(1, 300)
    rows = [(1, base), (2, base), (3, edited(base, 150)), (4, prose(2)), (5, prose(2) + " " + prose(3)), *ODD, (906, "one")]
    rows += [(1000 + i, edited(prose(4, 400), 390 - i)) for i in range(40)]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert found[1] == found[2] == found[3] == 1 and found[4] == 4 and found[5] == 5
    assert {found[i] for i in range(1000, 1040)} == {1000}
    assert [found[i] for i in (900, 901, 902, 903, 904, 905, 906)] == [900, 901, 902, 903, 904, 905, 904]
    assert near_duplicates.near_duplicate_classes(docs(spark, [])).count() == 0


def test_every_link_of_a_large_group_is_found(spark, monkeypatch):
    # made-up edits of one text: light copies, and chains whose far end is like its neighbour only
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    base = prose(20, 400).split(" ")
    rows = [(0, base)]
    for i in range(1, 41):
        rows.append((i, [*base[: 9 * i], f"light{i}", *base[9 * i + 1 :]]))
    for i in range(10):
        middle = [*base[:375], *prose(100 + i, 25).split(" ")]
        rows += [(100 + i, middle), (200 + i, [*prose(300 + i, 25).split(" "), *middle[25:]])]
    sets = {i: {tuple(words[k : k + 5]) for k in range(len(words) - 4)} for i, words in rows}
    alike = {(i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i in sets for j in sets if i != j}
    # the rarity of shingles moves no pair across the limit
    assert not any(0.79 < share < 0.84 for share in alike.values()) and alike[200, 0] < 0.79
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs(spark, [(i, " ".join(w)) for i, w in rows])).collect()}
    assert {r.class_id for r in found.values()} == {0}
    missed = [sum(alike[i, j] > 0.84 for j in sets if j != i) - found[i].n_links for i in sets]
    # of a thousand pairs this alike, less than one agrees in no band of its samples
    assert min(missed) >= 0 and sum(missed) <= 2


def test_one_document_of_each_class_stays(spark):
    kept = near_duplicates.keep_one_of_each_class(docs(spark, [(1, prose(1)), (2, prose(1)), (3, None)]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3] and "band" in kept.columns


def test_repeated_passages_are_cut_from_later_documents(spark):
    passage = prose(7, 30) + "\n" + prose(8, 30) + "\n\nshort end"
    rows = [(1, f"first\n{passage}\nmine"), (2, f"second\nown line\n{passage}\nyours"), (3, prose(9, 49)), (4, prose(9, 49)), *ODD]
    found = {r.doc_id: r.text for r in line_duplicates.delete_repeated_runs(docs(spark, rows)).collect()}
    assert found[1] == rows[0][1] and found[2] == "second\nown line\nyours"
    assert found[3] == found[4] == rows[2][1]
    assert all(found[i] == text for i, text in ODD)
    assert line_duplicates.delete_repeated_runs(docs(spark, [])).count() == 0


def test_benchmark_items_are_found_whole_and_edited(spark):
    item, other = prose(11, 40), prose(12, 30)
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, other), (3, "too short"), (4, None), (None, item)], "item_id long, text string")
    rows = [(1, f"{prose(13)} {item}. {prose(14)}"), (2, f"{prose(15)} {edited(item, 10)} {prose(16)}"), (3, prose(17)), (4, "too short"), (5, item[:60]), *ODD]
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_leaks.benchmark_matches(docs(spark, rows), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1)} and found[1, 1] == 1 and 0.7 < found[2, 1] < 1
    assert benchmark_leaks.benchmark_matches(docs(spark, rows), benchmark.limit(0)).count() == 0


def test_an_edited_benchmark_item_is_found_beside_whole_copies(spark):
    # a made-up item, whole and with every sixth word changed
    item = prose(31, 48)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, f"{prose(32)} {edited(item, 6)} {prose(33)}"), (2, f"{prose(34)} {item}"), (3, f"{item} {prose(35)}")]
    alone, beside = (
        {r.doc_id: r.score for r in benchmark_leaks.benchmark_matches(docs(spark, some), benchmark).collect()} for some in (rows[:1], rows)
    )
    assert alone[1] == beside[1] == pytest.approx(0.75, abs=0.02) and beside[2] == beside[3] == 1


def test_quality_choice_separates_held_out_labels(spark):
    good = [(i, prose(i, 80)) for i in range(300)]
    bad = [(1000 + i, re.sub(" ", " spam ", prose(i + 5000, 40))) for i in range(100)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)] + [(1000 + i, 0, 0) for i in range(50)] + [(5, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality.resample(docs(spark, good + bad + ODD), labels).collect()}
    assert sum(kept[i] for i in range(150, 300)) >= 145 and sum(kept[i] for i in range(1050, 1100)) <= 2
    everything = quality.resample(docs(spark, good[:5]), labels.limit(0)).collect()
    assert len(everything) == 5 and all(r.kept for r in everything)
    assert quality.resample(docs(spark, []), labels).count() == 0


def test_scores_agree_with_plain_counting(spark):
    rows = [(i, prose(i, 60)) for i in range(60)] + ODD
    found = {r.doc_id: r for r in scoring.text_scores(docs(spark, rows), "doc_id % 7 = 2").collect()}
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", text or ""), "\n"] for i, text in rows}
    counts: dict[str, int] = {}
    for i, own in split.items():
        for word in own if i % 7 != 2 else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, own in split.items():
        expected = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(expected) and r.score < 0 and r.held_out == (i % 7 == 2)
    assert scoring.text_scores(docs(spark, [])).count() == 0


def test_scores_equal_a_plain_count_of_the_same_model(spark, monkeypatch):
    # small blocks, so words and pairs meet across many of them
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 4000)
    words = VOCABULARY[:80]
    rows = [(i, " ".join(random.Random(i).choices(words, range(1, 81), k=90))) for i in range(150)] + ODD
    found = {r.doc_id: r.score for r in scoring.text_scores(docs(spark, rows), "doc_id % 7 = 2").collect()}
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", text or ""), "\n"] for i, text in rows}
    part = {i: 2 if i % 7 == 2 else int(zlib.crc32(f"held{i}".encode()) % 10 == 0) for i in split}
    both = {i: list(zip([own[-1], *own], own)) for i, own in split.items()}

    def counts(parts):
        chosen = [i for i in split if part[i] in parts]
        return Counter(w for i in chosen for w in split[i]), Counter(p for i in chosen for p in both[i])

    def shares(pair, single, pairs):
        return [pairs[pair] / max(1, single[pair[0]]), single[pair[1]] / single.total(), 1 / (len(everything[0]) + 1)]

    everything, main = counts((0, 1)), counts((0,))
    bucket = lambda count: count.bit_length()
    held = [p for i in split if part[i] == 1 for p in both[i]]
    weights = scoring._mixture(np.array([bucket(main[0][a]) for a, _ in held]), np.array([shares(p, *main) for p in held]), np.ones(len(held)))
    for i, own in both.items():
        expected = sum(np.log10(weights[bucket(everything[0][p[0]])] @ shares(p, *everything)) for p in own)
        assert found[i] == pytest.approx(expected, rel=0.01)


def test_mixture_weights_sum_to_one():
    own = np.random.default_rng(1)
    weights = scoring._mixture(own.integers(0, 9, 500), own.random((500, 3)), own.poisson(3, 500).astype(float), rounds=3)
    assert np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0 and (weights[1:] > 0).all()


def test_the_order_of_ordinary_words_counts(spark):
    # 6,000 made-up words, each equally frequent and always before the same other one
    pairs = [f"first{i} second{i}" for i in range(3000)]
    rows = [(i, " ".join(random.Random(i).sample(pairs, 3000))) for i in range(30)]
    rows += [(100, " ".join(pairs[:50])), (101, " ".join(" ".join(reversed(p.split())) for p in pairs[:50]))]
    found = {r.doc_id: r for r in scoring.text_scores(docs(spark, rows), "doc_id >= 100").collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score) and found[100].score > found[101].score + 100


def test_pieces_equal_the_library_and_cover_the_text(spark):
    texts = [*(t for _, t in ODD), "Ab  c ﬁ é\t１ 😀 ▁x  ", "12345 x\n\ny"]
    model = jobs.tokenizer_file()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in tokens.encode_documents(docs(spark, enumerate(texts)), model).collect()}
    for i, text in enumerate(texts):
        ids, data = library.encode(text or ""), (text or "").encode()
        assert found[i].ids == ids and found[i].decoded == (library.decode(ids) if ids else "")
        bounds = found[i].bounds
        assert b"".join(data[a:b] for a, b in zip(bounds, bounds[1:])) == (data if ids else b"")


def test_character_map_normalizes_like_the_library():
    rule = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = dict(tokens._fields(rule.serialized_model_proto()))[3]
    with open(jobs.tokenizer_file(), "rb") as file:
        # a second normalizer in the model replaces the first
        head = b"\x1a" + bytes([len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14])
        library = sentencepiece.SentencePieceProcessor(model_proto=file.read() + head + spec)
    encoder = tokens.OffsetEncoder(library.serialized_model_proto())
    texts = ["  ﬁ ① é x", "ｶﾞ　Ａ", "a\n b ﷺ", ""]
    for text, (ids, bounds) in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert all(a <= b for a, b in zip(bounds, bounds[1:])) and bounds[-1] <= len(text.encode())


def test_top_vectors_equal_brute_force(spark):
    values = np.random.default_rng(3).normal(size=(400, 12)).round(2)
    values[50:60] = values[40]
    rows = [(i, v.tolist(), i) for i, v in enumerate(values)] + [(997, None, 0), (998, [float("nan")] * 12, 0), (999, [None] * 12, 0), (0, values[0].tolist(), 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found: dict[int, list] = {}
    for r in top_vectors.top_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(values * 1024).astype(int)
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert found[q] == [(i, scores[i]) for i in best]
    assert top_vectors.top_vectors(vectors.limit(0), vectors, k=3).count() == 0


def test_queries_searched_together_find_their_own_best_vectors():
    random = np.random.default_rng(5)
    for dims in (1, 3, 20):
        vectors, queries = (np.floor(random.normal(size=(n, dims)) * 4) for n in (900, 30))
        ids, own = random.permutation(900), np.arange(30)
        found = top_vectors._best(queries, own, ids, vectors, np.argsort(vectors, axis=0), 5)
        for query, me, (near, scores) in zip(queries, own, found):
            best = sorted((-score, i) for i, score in zip(ids, vectors @ query) if i != me)[:5]
            assert list(zip(-scores, near)) == best


def test_vector_lists_are_read_only_as_deep_as_needed():
    vectors = np.arange(5000.0)[:, None]
    order = np.argsort(vectors, axis=0)
    vectors[2500] = 1e6  # would be the best if the middle of the list were read
    found = top_vectors._best(np.array([[1.0], [-1.0]]), np.array([4999, -1]), np.arange(5000), vectors, order, 2)
    assert [near.tolist() for near, _ in found] == [[4998, 4997], [0, 1]]


def test_main_text_leaves_the_frame_of_a_site_out(spark):
    page = "<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='cookie-notice'>ok?</div><article><h1>Head &amp;amp; line</h1><p>One\n two<p>three<script>x</script></article><footer>f</footer></body></html>"
    plain = "<body><div id=top>Our site</div><div id=body>{}</div></body>"
    rows = [(1, "http://a.org/1", page), (2, None, None), (3, "http://[bad", ""), (4, "http://b.org", "<p")]
    rows += [(10 + i, f"http://c.org/{i}", plain.format(prose(i, 5))) for i in range(6)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in page_text.main_text(pages).collect()}
    assert found[1].text == "Head &amp; line One two three" and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and found[2].n_chars == 0
    assert [found[10 + i].text for i in range(6)] == [prose(i, 5) for i in range(6)]
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_wrappers_keep_their_article_and_repeated_notices_in_it_go(spark):
    # made-up pages of two sites
    page = "<body><div class='site has sidebar'><div class='menu'>Home</div><article><p>{}</p><div class='x7'><p>Read our terms.</p></div></article><section class='comments'><article class='comment'>{}</article></section></div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(prose(i, 20), prose(50 + i, 40))) for i in range(6)]
    rows += [(10 + i, f"http://b.example/{i}", "<form><main><p>Same text.</p></main></form>") for i in range(5)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: prose(i, 20) for i in range(6)} | {10 + i: "Same text." for i in range(5)}


def test_personal_spans_count_code_points(spark):
    text = "😀 mail ann.b@mail.example.com or +1 (743) 555-3824, host 10.0.0.256 1.2.3.4.5, card 4111 1111 1111 1111"
    rows = [(1, text), (1, text), *ODD, (2, "4" * 5000 + " " + "a" * 50_000), (3, "a@b.com_x@c.de")]
    found = personal_data.personal_spans(docs(spark, rows)).where("strict").collect()
    own = [(r.kind, text[r.start : r.end]) for r in found if r.doc_id == 1]
    assert set(own) == {("email", "ann.b@mail.example.com"), ("phone", "+1 (743) 555-3824"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111")}
    assert len(own) == 4
    assert {r.span for r in found if r.doc_id != 1} == {"a@b.com", "_x@c.de"}
    assert personal_data.personal_spans(docs(spark, [])).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    def call(id_, name, arguments):
        return f'{{"tool_calls":[{{"id":"{id_}","name":"{name}","arguments":{arguments}}}]}}'

    messages = [
        (1, 1, "assistant", call("a", "add", '{"y": 2, "x": 1}')),
        (1, 2, "tool", '{"tool_call_id":"a","content":{"sum": 3}}'),
        (1, 3, "assistant", call("b", "add", '{"x":{"$ref":"a"},"y":"two","z":0}')),
        (1, 4, "assistant", call("c", "add", '{"x":{"$ref":"d"},"y":1}')),
        (1, 5, "assistant", call("d", "add", '{"x":{"$ref":"c"},"y":1}')),
        (1, 6, "assistant", call("e", "none", "{}")),
        (1, 7, "assistant", call("a", "add", "{}")),
        (2, None, None, None),
        (2, 1, "assistant", "no { json"),
    ]
    chats = spark.createDataFrame([(*m, 0) for m in messages], "conv_id long, turn long, role string, text string, level int")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "tool string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in tool_calls.linked_tool_calls(chats, tools).collect()}
    assert found["a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":{"sum":3}}' and found["a"].faults == []
    assert found["b"].level == 1 and found["b"].faults == ["unknown z", "type of y"]
    assert found["c"].level is None and found["d"].faults == ["circle"]
    assert found["e"].faults == ["no such tool"] and '"result":null' in found["e"].json
    assert tool_calls.linked_tool_calls(chats.limit(0), tools).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.exists(jobs.tokenizer_file())
