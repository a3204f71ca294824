"""Very long texts, control characters and unlabelled tables. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import time

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm import fingerprints, language_id, personal_data, word_lexicon


def test_many_addresses_in_one_text():
    text = " ".join(f"write user{i}@mail.example today" for i in range(100_000))
    start = time.monotonic()
    found = personal_data.find_values(text)
    near = list(personal_data.nearby_terms(text, found))
    assert len(found) == 100_000 and {term for _, _, term, *_ in near} >= {"write", "today"}
    assert time.monotonic() - start < 60


def test_nearby_terms_are_outside_all_values():
    text = "call +49 170 1234567 or anna@mail.example, not 10.0.0.1anna@mail.example please"
    found = personal_data.find_values(text)
    for _, _, term, start, end in personal_data.nearby_terms(text, found):
        assert text[start:end].lower() == term
        assert all(end <= a or b <= start for _, a, b in found)


def test_word_ids_of_random_characters(spark):
    draw = random.Random(8)
    characters = [chr(c) for c in range(128)] * 3 + list("éßñ漢😀́​ ")
    texts = [chr(c) for c in range(128)] + ["".join(draw.choices(characters, k=draw.randint(1, 40))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in word_lexicon.encode_documents(docs).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == " ".join(map(str, ids)), repr(texts[row.doc_id])
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(i, f"some text {i}", None) for i in range(20)], "doc_id long, text string, lang string")
    assert language_id.in_known_language(docs).count() == 20


def test_fingerprints_of_a_text_with_many_lines(spark):
    lines = [f"line {i} of the text" for i in range(100_000)]
    changed = [line + " again" if i % 4 == 0 else line for i, line in enumerate(lines)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(changed))], "doc_id long, text string")
    start = time.monotonic()
    first = fingerprints.compare_versions(docs).orderBy("doc_id").first()
    assert first.near_next == 75_000 / 125_000
    assert time.monotonic() - start < 90


def test_stored_fingerprints_give_the_changed_parts(spark):
    paragraphs = [f"paragraph number {i}" for i in range(500)]
    newer = paragraphs[:200] + ["a new paragraph"] + paragraphs[201:]
    docs = spark.createDataFrame([(1, "\n".join(paragraphs)), (2, "\n".join(newer))], "doc_id long, text string")
    old, new = (r.fingerprint for r in fingerprints.compare_versions(docs).orderBy("doc_id").collect())
    digests = spark.createDataFrame([(paragraphs[200],), ("a new paragraph",)], "part string").select(F.xxhash64("part"))
    stored = spark.createDataFrame([(old, new)], "old string, new string")
    found = stored.select(fingerprints.changed_parts(F.col("old"), F.col("new")).alias("parts")).first().parts
    assert sorted(found) == sorted(r[0] for r in digests.collect())
