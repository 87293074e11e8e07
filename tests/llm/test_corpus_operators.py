"""Corpus operators against brute force on small tables with odd rows.  All texts are made up."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from shelfprice.llm.decontaminate import find_benchmark_items
from shelfprice.llm.line_dedup import dedup_lines
from shelfprice.llm.nearest import nearest_vectors
from shelfprice.llm.ngram_join import GROUP_SHINGLES, _sides, similar_documents
from shelfprice.llm.personal_data import find_personal_data
from shelfprice.llm.quality import score_quality
from shelfprice.llm.secrets import find_secrets, spans
from shelfprice.llm.sentencepiece_codec import _Codec, decode_ids, encode_texts
from shelfprice.llm.token_counts import PieceCounter, TokenTree, count_tokens
from shelfprice.llm.word_counts import measure

SCHEMA = "doc_id long, text string, node int, row int, n int"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "two words"), (903, "two words"), (904, "Two  WORDS"), (905, "é " * 30_000)]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice("the of and a harbour river stone light winter market old paper door".split())
                    + rng.choice(["", "s", "ly", "er", "ing"]) for _ in range(n))


def words(text):
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similar_documents_match_brute_force(spark):
    rng, rows = random.Random(1), []
    for i in range(60):
        base = prose(rng, rng.randint(3, 120)).split()
        for copy in range(3):
            edited = [w if rng.random() > 0.02 * copy else "changed" for w in base]
            rows.append((i * 10 + copy, " ".join(edited)))
    rows += ODD
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset() for w in (words(t) for _, t in rows)]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    want = sorted((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i in range(len(rows)))
    assert sorted(map(tuple, similar_documents(table(spark, rows)).collect())) == want
    assert similar_documents(table(spark, [])).count() == 0


def test_large_ids_link_next_to_a_null_id(spark):
    text = prose(random.Random(9), 200)
    far = (1 << 60) + 1
    docs = [(far, text), (far + 2, text + " more"), (None, text + " other end")]
    got = {r.doc_id: r.component_id for r in similar_documents(table(spark, docs).coalesce(1)).collect() if r.doc_id}
    assert got == {far: far, far + 2: far}


def test_a_group_is_sent_once_to_all_its_partners(spark):
    def sent(added):
        opened = spark.createDataFrame([(1, h, added if h > 1 else 0) for h in range(1, 31)], "g long, h long, added long")
        return [(r.block, r.g, r.side) for r in _sides(opened).collect()]

    small = sent(10)
    assert sorted((g, side) for _, g, side in small) == [(1, 0), *[(h, 1) for h in range(2, 31)]]
    large = sent(GROUP_SHINGLES // 2)
    assert {g for _, g, side in large if side} == set(range(2, 31))
    blocks = Counter(block for block, _, side in large if side)
    assert max(blocks.values()) <= 2 and set(blocks) <= {block for block, g, side in large if (g, side) == (1, 0)}


def test_benchmark_items_are_found_with_few_edits(spark):
    rng = random.Random(2)
    item = prose(rng, 30)
    edited = item[:50] + "x" + item[51:90] + item[91:]
    docs = [(1, f"{prose(rng, 50)} {item.upper()} end"), (2, f"start {edited}"), (3, prose(rng, 200)), *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in find_benchmark_items(table(spark, docs), items).collect()) == [(1, 7, 0), (2, 7, 2)]
    assert find_benchmark_items(table(spark, docs), items.where("false")).count() == 0


def test_repeated_lines_stay_once(spark):
    rng = random.Random(3)
    line = prose(rng, 60)
    near = line + "s"
    docs = [(1, f"{line}\nshort\n\n{prose(rng, 20)}"), (2, f"{line.upper()}\nshort\nonly here in this text"), (3, near), *ODD]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in dedup_lines(table(spark, docs)).collect()}
    assert got[1] == (docs[0][1], 0)
    assert got[2] == ("short\nonly here in this text", 1)
    assert got[3] == ("", 1)
    assert got[900] == (None, 0) and got[904][1] == 0
    assert dedup_lines(table(spark, [])).count() == 0


def test_lines_with_one_changed_word_are_found(spark):
    rng, rows, pairs = random.Random(9), [], 0
    for size in (8, 10, 12, 25, 60):
        for _ in range(20):
            line = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 7))) for _ in range(size)]
            changed = list(line)
            changed[rng.randrange(size)] = "changed"
            rows += [(2 * pairs, " ".join(line)), (2 * pairs + 1, " ".join(changed))]
            pairs += 1

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    near = {b[0] for a, b in zip(rows[::2], rows[1::2]) if edits(a[1], b[1]) <= 0.2 * max(len(a[1]), len(b[1]))}
    got = {r.doc_id for r in dedup_lines(table(spark, rows)).collect() if r.lines_dropped}
    assert len(near) > 95 and got <= near and len(got) >= 0.98 * len(near)


def test_neighbours_reach_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(1500, 24)).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000, None), (2020, [0.0] * 24), (2040, [math.nan] * 24), (2060, [None] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert len(got) == 75 * 20
    hits = 0
    for query in range(0, 1500, 20):
        score = data @ data[query]
        best = [int(i) for i in np.argsort(-score) if i != query][:20]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r.score for r in mine] == sorted((r.score for r in mine), reverse=True)
        assert np.allclose([r.score for r in mine], score[[r.vec_id for r in mine]], rtol=1e-12)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.95 * 75 * 20
    assert nearest_vectors(vectors.where("false"), vectors).count() == 0


def test_neighbours_of_uneven_lengths(spark):
    rng = np.random.default_rng(14)
    data = rng.normal(size=(16_000, 48)) * rng.lognormal(sigma=0.5, size=(16_000, 1))
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(data)), "embedding": list(data)}))
    got = nearest_vectors(vectors, vectors.where("vec_id % 80 = 0")).toPandas().groupby("query_id").vec_id.agg(set)
    score = data[::80] @ data.T
    score[range(200), range(0, 16_000, 80)] = -math.inf
    best = np.argsort(-score, axis=1)[:, :20]
    assert sum(len(got[80 * i] & set(ids)) for i, ids in enumerate(best.tolist())) >= 0.95 * 200 * 20


def test_quality_model_rejects_junk_only(spark):
    rng = random.Random(6)
    good = [(i, ". ".join(prose(rng, 12).capitalize() for _ in range(5)) + ".") for i in range(150)]
    junk = [(i, " | ".join(prose(rng, 40).split())) for i in range(1000, 1030)]
    keep = {r.doc_id: r.keep for r in score_quality(table(spark, good + junk + ODD[:3])).collect()}
    assert all(keep[i] for i, _ in good) and not any(keep[i] for i, _ in junk + ODD[:3])
    assert score_quality(table(spark, [])).count() == 0


def test_abusive_prose_is_rejected(spark):
    """Abuse is made up: invented words stand for it, strewn into harmless prose."""
    rng = random.Random(11)
    rows, toxic = [], {}
    for i in range(600):
        text = [w.capitalize() for w in prose(rng, 60).split(" ")]
        toxic[i] = i % 6 == 0
        for _ in range(3 if toxic[i] else 0):
            text.insert(rng.randrange(60), rng.choice(["grobbel", "Snarvit,", "PLUKKER!"]))
        rows.append((i, " ".join(text).lower() + "."))
    labelled = spark.createDataFrame([(i, int(toxic[i])) for i in range(400)] + [(None, 1), (7, None), (5000, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_quality(table(spark, rows + ODD), labelled).collect()}
    new = range(400, 600)
    assert sum(got[i].keep == toxic[i] for i in new) <= 2
    assert got[900].quality == got[901].quality == got[902].quality == 0 and got[1].node == 1
    assert all(r.keep for r in score_quality(table(spark, rows)).collect())


def test_measures_match_plain_counts():
    rng = random.Random(15)
    texts = ["".join(rng.choices(["Ab", "é", " ", "\n", "9", "|", "😀", "ab ab "], k=rng.randint(0, 30))) for _ in range(300)] + ["", " \t"]
    found = measure(texts)
    for i, text in enumerate(texts):
        split = text.lower().split()
        size = max(1, len(text))
        assert found.n_words[i] == len(split) and found.distinct[i] == len(set(split))
        assert math.isclose(found.letters[i], sum(c.isalpha() for c in text) / size)
        assert math.isclose(found.repeated[i], sum(a == b for a, b in zip(split, split[1:])) / max(1, len(split)))
        alone = measure([text])
        assert np.array_equal(alone.word, found.word[found.word_row == i]) and np.allclose(alone.value, found.value[found.row == i])


def test_personal_data(spark):
    text = "😀 mail a.b@c.example, 10.0.0.256 10.0.0.7 card 4111 1111 1111 1111 call +1 (377) 555-0271 x " + "1 " * 20_000
    rows = {r.doc_id: r for r in find_personal_data(table(spark, [(1, text), *ODD])).collect()}
    assert [text[s.start:s.end] for s in rows[1].found] == ["a.b@c.example", "10.0.0.7", "4111 1111 1111 1111", "+1 (377) 555-0271"]
    assert rows[900].found == [] and rows[900].n_email == 0
    card = find_personal_data(table(spark, [(1, "x 4111-1111-1111-1111.")])).first()
    assert (card.n_card, card.found[0].start, card.found[0].end) == (1, 2, 21)


def fixed_formats(text):
    """Spans of the fixed formats by plain patterns."""
    def digits(match):
        return re.sub("[^0-9]", "", match)

    def luhn(number):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted((m.start(), list(formats).index(kind), kind, m.end())
                  for kind, (pattern, fine) in formats.items() for m in re.finditer(pattern, text) if fine(m[0]))


def test_personal_data_matches_plain_patterns(spark):
    rng = random.Random(13)
    parts = ["a", "b.c", "@", "@", ".", "-", "_", " ", "+", "1", "25", "256", "0", "10.0.0.1", "4111 1111 1111 1111", "+1 377 555 0271", "é", "😀", "(", ")", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.found if s.kind != "id"]
           for r in find_personal_data(table(spark, enumerate(texts))).collect()}
    assert got == {i: [(s, kind, e) for s, _, kind, e in fixed_formats(t)] for i, t in enumerate(texts)}
    assert find_personal_data(table(spark, [])).count() == 0


def test_long_runs_without_blanks_are_searched(spark):
    run = "aB3" * 400_000
    rows = find_personal_data(table(spark, [(1, run), (2, f"{run}@mail.example"), (3, "7" * 1_000_000)])).collect()
    assert {r.doc_id: r.n_email for r in rows} == {1: 0, 2: 1, 3: 0}


def test_trusted_contexts_find_more(spark):
    texts = [(i, f"write to reader{i}@mail.example now") for i in range(40)] + [(99, "write to member77-A now")]
    rows = {r.doc_id: r for r in find_personal_data(table(spark, texts)).collect()}
    assert rows[99].n_id == 1 and [(s.start, s.end) for s in rows[99].found] == [(9, 19)]


def test_secret_forest(spark):
    rng = random.Random(7)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))  # made-up keys
    labelled = [(i, f'token = "{key()}"' if i % 2 else f"chapter-{i}-of-the-whole-text", "a", i % 2) for i in range(200)]
    labelled = spark.createDataFrame(labelled, "doc_id long, text string, path string, secret int")
    docs = spark.createDataFrame([(1, f'api token = "{key()}" x', None), (2, "see chapter-12-of-the-whole-text", "p"), (3, None, None)],
                                 "doc_id long, text string, path string")
    assert {r.doc_id: r.secret for r in find_secrets(docs, labelled).collect()} == {1: True, 2: False}
    assert {(r.doc_id, r.chance, r.secret) for r in find_secrets(docs, labelled.where("false")).collect()} == {(1, None, None), (2, None, None)}
    assert find_secrets(docs.where("false"), labelled).count() == 0


def test_assigned_values_are_candidates():
    text = "password: 'hunter' and api_key=ABCDEFGHIJKLMNOP, see 0123456789abcdef0 now"  # made up
    assert [text[a:b] for a, b in spans(text)] == ["hunter", "ABCDEFGHIJKLMNOP", "0123456789abcdef0"]


def test_token_ids_round_trip(spark, tokenizers):
    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    rows = ODD + [(1, "a  b \n c 日本 ☃"), (2, "</s> <0x0A>")]
    ids = encode_texts(table(spark, rows), model)
    got = ids.collect()
    assert all(r.round_trip and r.same_ids and len(r.token_ids) == r.n_tokens for r in got)
    back = sorted(((r.doc_id, r.text) for r in decode_ids(ids, model).collect()))
    assert back == sorted((i, t or "") for i, t in rows)


def test_words_are_encoded_in_portions(tokenizers, monkeypatch):
    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as file:
        codec = _Codec(file.read(), True)
    texts, sizes, encoded = pa.array([" ".join(f"word{i * j}" for j in range(20)) for i in range(30)] + ["", "two  blanks"]), [], codec._encoded
    whole = codec.encode(texts)
    monkeypatch.setattr("shelfprice.llm.sentencepiece_codec.UNITS", 7)
    monkeypatch.setattr(codec, "_encoded", lambda tokenizer, units: sizes.append(len(units)) or encoded(tokenizer, units))
    ids, back, same = codec.encode(texts)
    assert max(sizes) == 7 and ids.equals(whole[0]) and all(back.to_pylist()) and all(same.to_pylist())
    assert len(codec.encode(texts[:0])[0]) == 0


def test_edited_counts_equal_full_counts(spark, tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = file.read()
    counter, rng = PieceCounter(ranks), random.Random(8)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", " ", "  ", "\n", "'s", "1", "é", "."], k=rng.choice([0, 1, 50, 600])))
        tree = TokenTree(text, counter)
        for _ in range(3):
            start, removed, new = rng.randint(0, len(text)), rng.choice([0, 1, 200]), "".join(rng.choices("a 1'\n", k=rng.choice([0, 4, 90])))
            text = text[:start] + new + text[start + removed:]
            tree.edit(start, removed, new)
            assert tree.text == text and tree.tokens == len(counter.encoding.encode_ordinary(text))
    docs = table(spark, ODD).selectExpr("*", "array(named_struct('start', 3, 'removed', 2, 'inserted', 'new')) edits")
    assert count_tokens(docs, ranks).count() == len(ODD)
