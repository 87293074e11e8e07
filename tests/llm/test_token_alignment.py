"""Alignment of two tokenizers against a plain version.  All texts are made up."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfprice.llm.token_alignment import align_tokenizers, pair_counts


@pytest.fixture(scope="module")
def models():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()
    return read("byte_bpe_50k.json"), read("piece_bpe_32k.model")


def plain_version(rows, byte_bpe, piece_model):
    first, second = Tokenizer.from_str(byte_bpe.decode()), SentencePieceProcessor(model_proto=piece_model)
    first.encode_special_tokens = True
    alphabet = sorted(range(256), key=lambda b: not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b))
    letters = {b: chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b else chr(256 + i - 188) for i, b in enumerate(alphabet)}
    byte_of = {c: b for b, c in letters.items()}
    docs, counts = [], Counter()
    for doc, text in rows:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        tokens_a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if text else []
        tokens_b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                    for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))] if text else []
        if not text or not b"".join(t for _, t in tokens_a) == b"".join(t for _, t in tokens_b) == (" " + text).encode():
            docs.append((doc, 0, 0, [], ""))
            continue
        ends_a, ends_b, at = {}, {}, 0
        for i, t in tokens_a:
            at += len(t)
            ends_a[at] = i
        at = 0
        for i, t in tokens_b:
            at += len(t)
            ends_b[at] = i
        links, groups, last = [], [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            links.append((ends_a[end], ends_b[end]))
            groups.append("|".join(",".join(str(i) for e, i in ends.items() if last < e <= end) for ends in (ends_a, ends_b)))
            last = end
        counts.update(links)
        docs.append((doc, len(tokens_a), len(tokens_b), links, ";".join(groups)))
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return counts, [(doc, n_a, n_b, len(links), len(links), sum(counts[p] == top[p[1]] for p in links), sum(counts[p] for p in links), groups)
                    for doc, n_a, n_b, links, groups in docs]


def documents():
    rng = random.Random(8)
    words = "harbour stone unbelievable the of Größe 漢字 🙂 12345 \n \t  -- http://a.b naïve <s> <|endoftext|> l'été".split(" ")
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 60)))) for i in range(200)]
    return rows + [(900, None), (901, ""), (902, "   "), (903, "holds a ▁ mark"), (904, "twice"), (904, "twice"), (905, "\x00 zero"),
                   (None, "no id"), (906, "word " * 900), (907, "x" * 3_000)]


@pytest.mark.parametrize("block_bytes", [1 << 24, 600])
def test_alignment_matches_plain_version(spark, tmp_path, models, block_bytes):
    rows = documents()
    docs = spark.createDataFrame([(*r, 1, "x", 3) for r in rows], "doc_id long, text string, slot int, a string, links int").repartition(3)
    got = align_tokenizers(docs, *models, f"{tmp_path}/run", block_bytes=block_bytes)
    counts, want = plain_version(rows, *models)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    pairs = pair_counts(spark.read.parquet(f"{tmp_path}/run/index")).collect()
    assert {(r.a, r.b): r.links for r in pairs} == counts
    assert align_tokenizers(docs.where("false"), *models, f"{tmp_path}/none").count() == 0


def test_pairs_in_most_documents_use_full_bitmaps(spark, tmp_path, models):
    docs = spark.range(9_000).selectExpr("id as doc_id", "concat('the harbour', if(id % 3 = 0, ' the', '')) as text").coalesce(1)
    got = align_tokenizers(docs, *models, f"{tmp_path}/run").groupBy("n_links").agg({"count_sum": "min", "n_best": "min"}).orderBy("n_links").collect()
    pairs = {(r.documents, r.links) for r in pair_counts(spark.read.parquet(f"{tmp_path}/run/index")).collect()}
    assert (9_000, 12_000) in pairs
    assert got[-1].n_links == got[0].n_links + 1 and got[-1]["min(count_sum)"] == got[0]["min(count_sum)"] + 12_000
