"""Each operator against a brute-force version on small invented rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from starledger.llm import (
    exact_dedup,
    fingerprints,
    language_id,
    ngram_join,
    packing,
    personal_data,
    sharding,
    substring_dedup,
    token_counts,
    word_lexicon,
)

SCHEMA = "doc_id long, text string, lang string, row string, head int"  # with names that the operators use inside


def invented_texts() -> list[str | None]:
    """Made-up prose: random words, copies, near copies, shared passages, and odd texts."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéßñ", k=draw.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    long, passage = prose(3000), prose(60)
    near = long.split(" ")
    near[700] = "changed"
    texts = [prose(draw.randint(1, 120)) + ".\n" + prose(20) for _ in range(20)]
    texts += [long, long, long + " end", " ".join(near), texts[3], texts[3], f"{prose(30)} {passage}", f"{passage} {prose(9)}"]
    texts += ["spam " * 200, "x" * 5000, None, None, "", " \n\t ", "Ünï <|endoftext|> İΣ ΑΣ 漢字 ٣ 😀 it's", "A b", "a B"]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, text, "en", "r", 1) for i, text in enumerate(invented_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_exact_copies(docs, rows, empty):
    found = by_id(exact_dedup.copy_groups(docs))
    for doc_id, text, *_ in rows:
        same = [i for i, other, *_ in rows if (other or "") == (text or "")]
        got = found[doc_id]
        assert (got["keep_id"], got["group_size"], got["kept"]) == (max(same), len(same), doc_id == max(same))
        assert got["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for _, t, *_ in rows})
    assert exact_dedup.copy_groups(empty).count() == 0


def test_one_of_identical_rows_stays(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    assert exact_dedup.without_copies(spark.read.parquet(str(tmp_path / "d"))).collect() == [(1, "a")]


def test_personal_data(spark):
    # Addresses, numbers and names here are made up for the test.
    text = "é mail a.b@c-d.org_x@y.zz or @b.com@c.org, 1.2.3.4.5 and 999.1.1.1, 4111 1111-1111 1111, +49 (30) 1234567 !"
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    ok = lambda kind, s: {
        "email": True,
        "ip": all(int(p) < 256 for p in s.split(".")) if kind == "ip" else True,
        "card": 16 <= len(re.sub(r"\D", "", s)) <= 19 and personal_data.luhn(re.sub(r"\D", "", s)),
        "phone": 8 <= len(re.sub(r"\D", "", s)) <= 15,
    }[kind]
    want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if ok(k, m[0])]
    assert personal_data.find_values(text) == want and len(want) >= 5


def test_terms_that_reveal_a_value_are_hidden(spark):
    # "Zorblatt" is an invented name that only occurs beside one invented address.
    texts = [f"note {w} from Zorblatt at z@mail.test about {w}" for w in ("alpha", "beta", "gamma", "delta")]
    texts += [f"a note about common words from somewhere at number {i}" for i in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert hidden[0] == "note alpha from [TERM] at [EMAIL] about alpha"
    assert all(hidden[i] == text for i, text in enumerate(texts) if i >= 4)


def test_word_codec(docs, rows, empty):
    reference = tokenizer("word_bpe_49k.json")
    found = by_id(word_lexicon.encode_documents(docs))
    for doc_id, text, *_ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id]["ids"] == " ".join(map(str, ids)) and found[doc_id]["n_tokens"] == len(ids)
        assert found[doc_id]["decoded"] == reference.decode(ids, skip_special_tokens=False)
    assert word_lexicon.encode_documents(empty).count() == 0


def test_lexicon_shares_endings():
    words = sorted(a + b for a in (b"walk", b"talk", b"jump") for b in (b"", b"ed", b"ing", b"s"))
    lexicon = word_lexicon.Transducer(word_lexicon.compile_lexicon(words, [[i, i + 1] for i in range(len(words))]))
    assert lexicon.find(words).tolist() == list(range(len(words)))
    assert lexicon.find([b"walke", b"", b"x", b"walkeds"]).tolist() == [-1] * 4
    assert lexicon.ids_of(3) == [3, 4]
    assert len(lexicon.edges) < 25  # 12 words of 5 to 8 bytes with their ends


def test_near_duplicates(docs, rows, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    root = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = by_id(ngram_join.near_duplicates(docs))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == {k: (len(sets[k]), root[k]) for k in sets}
    kept = ngram_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(root.values())
    assert ngram_join.near_duplicates(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    split = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc_id, text, *_ in rows}
    seen: dict[tuple, int] = {}
    for words in split.values():
        for i in range(len(words) - 34):
            seen[tuple(words[i : i + 35])] = seen.get(tuple(words[i : i + 35]), 0) + 1
    found = by_id(substring_dedup.remove_repeats(docs))
    for doc_id, words in split.items():
        gone = {i + k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(35)}
        assert found[doc_id]["kept_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc_id]["n_words"], found[doc_id]["n_removed"]) == (len(words), len(gone))
    assert substring_dedup.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("period", substring_dedup.COVERS)
def test_covers_hold_every_shift(period):
    places = substring_dedup.COVERS[period]
    assert {(a - b) % period for a in places for b in places} == set(range(period))


def test_fingerprints(docs, rows, empty):
    found = by_id(fingerprints.compare_versions(docs))
    texts = [text or "" for _, text, *_ in rows]
    parts = lambda s: {q for p in s.split("\n") if p.strip(" ") for q in re.split(r"(?<=[.!?])[ \t\n\x0b\f\r]+", p, maxsplit=1)}
    like = lambda a, b: len(parts(a) & parts(b)) / len(parts(a) | parts(b)) if parts(a) | parts(b) else 1.0
    for i, (text, following) in enumerate(zip(texts, texts[1:] + texts[:1])):
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["near_edited"] == pytest.approx(like(text, edited))
        assert found[i]["near_next"] == pytest.approx(like(text, following))
    assert found[20]["fingerprint"] == found[21]["fingerprint"] != found[22]["fingerprint"]
    assert fingerprints.compare_versions(empty).count() == 0


def test_language_on_held_out_texts(spark, empty):
    # Invented texts from typical syllables of two languages, and texts without letters.
    draw = random.Random(1)
    parts = {"de": ["sch", "ung", "heit", "der", "ein", "ich"], "fr": ["eau", "tion", "les", "oi", "que", "é"]}
    made = lambda lang: " ".join("".join(draw.choices(parts[lang], k=2)) for _ in range(30))
    rows = [(i, made(lang), lang) for i, lang in enumerate(["de", "fr"] * 100)] + [(900, None, "de"), (901, "12 !", "fr")]
    found = by_id(language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    held = [(found[i]["lang_pred"], lang) for i, _, lang in rows if found[i]["held_out"] and i < 900]
    assert len(held) > 40 and np.mean([a == b for a, b in held]) > 0.95
    assert {found[900]["lang_pred"], found[901]["lang_pred"]} == {"und"}
    assert language_id.identify(empty).count() == 0


def test_packing(docs, rows, empty):
    reference = tokenizer("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, size=64).collect()
    lengths = {i: len(reference.encode(text or "", add_special_tokens=False).ids) + 1 for i, text, *_ in rows}
    filled: dict[int, list] = {}
    for p in pieces:
        lengths[p["doc_id"]] -= p["length"]
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert p["length"] == 64 or p["piece"] == 0
    assert set(lengths.values()) == {0}
    for places in map(sorted, filled.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(filled) <= 1.05 * sum(p["length"] for p in pieces) / 64 + 1
    assert packing.pack_documents(empty).count() == 0


def test_the_fullest_sequence_closes_first():
    held = packing.OpenSequences(10, most_open=2)
    assert [held.place(n) for n in (7, 6, 5, 3, 4)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 5)]


def test_sharding(spark, docs, rows, empty):
    found = sharding.shard_rows(docs, shards=4).collect()
    assert len(found) == len(rows)
    for shard in range(4):
        places = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert places == list(range(len(places)))
    assert {r["doc_id"]: r["size"] for r in found} == {i: len((t or "").encode()) + 1 for i, t, *_ in rows}
    assert sharding.shard_rows(empty, shards=4).count() == 0


def test_new_shards_take_few_slots(spark, tmp_path):
    draw = random.Random(2)
    sizes = [draw.randint(1, 1000) for _ in range(4096)]
    first = sharding.deal(sizes, 16)
    grown = sharding.rebalance(first, sizes, 17)
    loads = [sum(s for s, o in zip(sizes, grown.owners) if o == shard) for shard in range(17)]
    assert max(loads) - min(loads) < 1000 and grown.version == 2
    assert sum(a != b for a, b in zip(first.owners, grown.owners)) < 4096 / 17 * 1.5
    grown.save(spark, str(tmp_path))
    assert sharding.SlotMap.load(spark, str(tmp_path), 2) == grown


def test_token_counts(docs, rows, empty):
    reference = tokenizer("byte_bpe_50k.json")
    found = by_id(token_counts.token_counts(docs))
    for doc_id, text, *_ in rows:
        n = len(reference.encode(text or "", add_special_tokens=False).ids)
        assert (found[doc_id]["n_tokens"], found[doc_id]["over_limit"]) == (n, n > 512)
    assert token_counts.token_counts(empty).count() == 0
