"""Corpus operators against plain one-machine versions, on odd rows and on empty tables."""

import random

import pytest
from pyspark.sql import functions as F

from emporium.llm import (
    exact_dedup, fixity, language, likelihood, mixing, near_dedup, personal_data, quality, repeats, tokenise,
)
from emporium.llm.components import connected_components
from emporium.llm.queries import default_vocabulary
from tests.llm import brute


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


def test_exact_copies(docs, pairs, none):
    got = by_id(exact_dedup.label_copies(docs), "keep_id", "group_size", "kept", "text_sha256")
    assert got == brute.exact_copies(pairs)
    assert exact_dedup.label_copies(none).count() == 0


def test_dropping_copies_keeps_one_whole_row(docs, rows, pairs):
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    want = {i for i, v in brute.exact_copies(pairs).items() if v[2]}
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[0]) == [r for r in rows if r[0] in want]


def test_quality_counts(docs, pairs, none):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = quality.assess(docs)
    assert by_id(found, *columns) == brute.quality(pairs)
    assert found.filter("base_failed and kept").count() == 0
    assert quality.assess(none).count() == 0


def test_text_without_common_words_is_not_kept(spark):
    # Made-up words; common ones are a fifth of the usual text.
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefghij", k=r.randint(3, 8)))
    text = lambda n, common: " ".join(("the", "of", "and", "to")[i // 5 % 4] if common and i % 5 == 0 else word() for i in range(n))
    rows = [(i, text(200, True), "en") for i in range(100)] + [(100, text(200, False), "en"), (101, text(50, False), "en")]
    found = quality.assess(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {i for i, v in by_id(found, "kept").items() if not v[0]} == {100, 101}


def test_long_words_can_be_common(spark):
    rows = [(i, " ".join(f"w{i}x{k} gemeinschaft" for k in range(30)), "de") for i in range(20)]
    rows.append((20, " ".join(f"w20x{k}" for k in range(60)), "de"))
    found = by_id(quality.assess(spark.createDataFrame(rows, "doc_id long, text string, lang string")), "word_distance")
    assert found[20][0] > 0.3 > found[0][0]


def test_repeated_passages(docs, pairs, none):
    cut = repeats.remove_repeats(docs).withColumn("sha", F.sha2("kept", 256))
    assert by_id(cut, "n_bytes", "n_removed", "n_spans", "sha") == brute.repeats(pairs, repeats.LENGTH)
    assert repeats.remove_repeats(none).count() == 0


def test_near_copies(docs, pairs, none):
    got = by_id(near_dedup.near_duplicates(docs), "n_shingles", "component_id", "kept")
    assert got == brute.near_copies(pairs)
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_copies_in_blocks(docs, pairs, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 2)
    got = by_id(near_dedup.near_duplicates(docs), "n_shingles", "component_id", "kept")
    assert got == brute.near_copies(pairs)


def test_only_ids_are_dealt_into_groups(docs, monkeypatch):
    """Registers and texts join the groups that are compared, and groups are read back, not built again."""
    seen, find = [], near_dedup._links_in_groups
    monkeypatch.setattr(near_dedup, "_links_in_groups", lambda members, *rest: seen.append(members) or find(members, *rest))
    near_dedup.near_duplicates(docs).count()
    assert [sorted(m.columns) for m in seen] == [["doc_id", "first_id", "group_id", "group_size"]] * 2
    assert not any("Join" in m._jdf.queryExecution().optimizedPlan().toString() for m in seen)


def test_only_grouped_texts_move(spark):
    """Made-up texts: those in no group are left out before they are joined to the groups."""
    texts = spark.range(10_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    members = spark.createDataFrame([(1, 7), (2, 7), (1, 9)], "group_id long, doc_id long")
    joined = near_dedup._with_details(members, texts)
    assert sorted(map(tuple, joined.select("group_id", "doc_id", "text").collect())) == [(1, 7, "text 7"), (1, 9, "text 9"), (2, 7, "text 7")]
    assert "getbit" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_ungrouped_documents_are_passed_over_once(spark, monkeypatch):
    """Made-up texts: one large group needs a second look, and only its own documents are read for that."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 4)
    r = random.Random(11)
    words = [f"w{r.randrange(500)}" for _ in range(400)]
    rows = [(i, " ".join(f"x{i}y{k}" if k < i else w for k, w in enumerate(words))) for i in range(40)]
    rows += [(i, f"text {i} of its own") for i in range(40, 2000)]
    seen, find = [], near_dedup.possible_matches
    monkeypatch.setattr(near_dedup, "possible_matches", lambda found, *rest: seen.append(found.count()) or find(found, *rest))
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")), "n_shingles", "component_id", "kept")
    assert got == brute.near_copies(rows)
    assert len(seen) > 2 and seen.count(2000) == 2


def test_large_group_of_near_copies(spark, monkeypatch):
    # Made-up text; each version replaces another share of its words, so some are alike only through others.
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 8)
    r = random.Random(11)
    words = [f"w{r.randrange(500)}" for _ in range(400)]
    rows = []
    for i in range(120):
        changed = {r.randrange(400) for _ in range(i % 15)}
        rows.append((i, " ".join(f"x{i}y{k}" if k in changed else w for k, w in enumerate(words))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (80, 85, 95):
        got = by_id(near_dedup.near_duplicates(docs, percent), "n_shingles", "component_id", "kept")
        assert got == brute.near_copies(rows, percent)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 3000)] + [(5, 5), (2999, 3), (160, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(
        [(i, 100) for i in range(100, 161)] + [(i, 3) for i in (3, 7, *range(1000, 3000))]
    )


def test_personal_data(docs, pairs, none):
    found = personal_data.find_spans(docs)
    listed = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    spans = F.concat(*[listed(k) for k in personal_data.KINDS])
    sizes = [F.size(k).alias(f"n_{k}") for k in personal_data.KINDS]
    digested = found.select("doc_id", *sizes, F.sha2(F.array_join(spans, ","), 256).alias("sha"))
    got = by_id(digested, "n_email", "n_ip", "n_card", "n_phone", "sha")
    assert got == brute.personal(pairs)
    assert personal_data.find_spans(none).count() == 0
    for row in personal_data.sanitise(docs).filter("text like '%[EMAIL]%'").collect():
        assert "jo.doe" not in row["text"] and "4111 1111" not in row["text"]


def test_terms_near_one_value_become_spans(spark):
    # The name and address are made up for the test.
    text = "ask Zanzibarov at z@mail.example.com about the report"
    others = ["ask about the report", "ask at the report about it", "about the report at ask", "the report at ask about"]
    docs = spark.createDataFrame(list(enumerate([text, "well, " + text, *others])), "doc_id long, text string")
    terms = {r["doc_id"]: [t["term"] for t in r["term"]] for r in personal_data.find_spans(docs).collect()}
    assert terms == {0: ["zanzibarov"], 1: ["zanzibarov"], 2: [], 3: [], 4: [], 5: []}


def test_telling_terms_are_found_anywhere(spark):
    # The name and address are made up for the test.
    far = "Zanzibarov wrote this. " + "ask about the report " * 60 + "z@mail.example.com"
    texts = [far, "well, " + far, "the report of (Zanzibarov), about Zanzibarov", *["ask about the report"] * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_spans(docs)
    places = {r["doc_id"]: [texts[r["doc_id"]][t["start"] : t["end"]] for t in r["term"] if t["term"] == "zanzibarov"] for r in found.collect()}
    assert places == {0: ["Zanzibarov"], 1: ["Zanzibarov"], 2: ["(Zanzibarov),", "Zanzibarov"], **{i: [] for i in range(3, 8)}}
    assert personal_data.sanitise(docs, found).filter("text like '%Zanzibarov%'").count() == 0


def test_likelihood(docs, pairs, none, vocabulary, monkeypatch):
    monkeypatch.setattr(likelihood, "LOCAL_WORDS", 5)
    scored = likelihood.score_documents(docs, vocabulary)
    got = by_id(scored, "held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    want = brute.plain_likelihood(pairs)
    assert {i: v[:4] for i, v in got.items()} == {i: v[:4] for i, v in want.items()}
    assert all(abs(got[i][4] - want[i][4]) < 1e-6 * (1 + abs(want[i][4])) for i in want)
    assert scored.filter("score is null or score > 0 or isnan(score)").count() == 0
    assert likelihood.score_documents(none, vocabulary).count() == 0


def test_marginal_sums_all_segmentations():
    import math

    pieces = {p: math.log(v) for p, v in {"a": 0.2, "b": 0.3, "ab": 0.1, "ba": 0.05}.items()}
    want = 0.2 * 0.3 * 0.2 + 0.1 * 0.2 + 0.2 * 0.05
    assert abs(math.exp(likelihood.marginal("aba", pieces, [0.0] * 256, 2)) - want) < 1e-12


def test_tokens_decode_to_the_text(docs, pairs, none, vocabulary, monkeypatch):
    for size in (tokenise.PART_CHARS, 100):
        monkeypatch.setattr(tokenise, "PART_CHARS", size)
        encoded = tokenise.encode(docs.filter("doc_id <> 178") if size == 100 else docs, vocabulary)
        assert encoded.filter("not unchanged").count() == 0
        parts = {}
        for r in tokenise.decode(encoded, vocabulary).collect():
            parts.setdefault(r["doc_id"], {})[r["part"]] = r["text"]
        got = {i: "".join(p[k] for k in sorted(p)) for i, p in parts.items()}
        assert got == {i: t or "" for i, t in pairs if i in got} and len(got) >= len(pairs) - 1
    assert tokenise.encode(none, vocabulary).count() == 0


def test_tokens_do_not_depend_on_parts(spark, vocabulary, monkeypatch):
    # Made-up words of few letters, of which many segmentations score the same, some longer than any piece.
    monkeypatch.setattr(tokenise, "PART_CHARS", 100)
    r = random.Random(3)
    word = lambda: "".join(r.choices("ab=", k=r.choice((2, 5, 30, 60))))
    texts = ["".join(word() + r.choice((" ", "  ", "\n", " \n ")) for _ in range(40)) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = {(x["doc_id"], x["part"]): x["tokens"] for x in tokenise.encode(rows, vocabulary).collect()}
    got = [[t for k in sorted(parts) if k[0] == i for t in parts[k]] for i in range(len(texts))]
    encoder = tokenise.Encoder(vocabulary)
    assert got == [encoder.encode(t).tolist() for t in texts] and len(parts) > 10 * len(texts)


def test_parts_score_as_well_as_the_whole(docs, vocabulary, monkeypatch):
    monkeypatch.setattr(tokenise, "PART_CHARS", 64)
    encoder = tokenise.Encoder(vocabulary)
    score_of = {i: vocabulary.scores[p] for p, i in vocabulary.ids.items()}
    some = docs.filter("char_length(text) between 65 and 2500")
    total = {}
    for r in tokenise.encode(some, vocabulary).collect():
        total[r["doc_id"]] = total.get(r["doc_id"], 0) + sum(score_of.get(t, vocabulary.byte_score) for t in r["tokens"])
    assert total == {r["doc_id"]: encoder.score(r["text"]) for r in some.collect()}


def test_language(spark, docs, none):
    en, fr = "the cat and the dog were in the house with them ", "le chat et le chien sont dans la maison avec eux "
    rows = [(i, (en, fr)[i % 2] * 3, ("en", "fr")[i % 2], "x.example.com", None) for i in range(60)]
    rows += [(100, en, "fr", None, None), (101, None, "en", None, None), (102, "123 !!", None, None, None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, language string")
    found = language.identify(labelled)
    got = by_id(found, "language", "accepted")
    assert got[0] == ("en", True) and got[1] == ("fr", True) and got[100] == ("en", True)
    assert got[101] == got[102] == ("und", False)
    assert language.identify(docs).count() == docs.count()
    assert language.identify(none).count() == 0


def test_every_declared_language_is_known(spark):
    rare = [f"q{a}{b}" for a in "abcdefghijklmno" for b in "abcdefghijklmn"]
    rows = [(i, "the cat and the dog", "en") for i in range(5000)] + [(5000 + i, f"{c} words", c) for i, c in enumerate(rare)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.TextModel(language.gram_counts(labelled, training_docs=20))
    assert model.languages == [*sorted(["en", *rare]), "und"]


def test_spellings_of_a_language_count_as_one(spark):
    tags = ["en", "EN", "en-US", " en ", "english text", "--"]
    rows = [(i, "the cat and the dog were in the house", tags[i % 6], "no", "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, accepted string, language string")
    docs = docs.withColumn("source", F.lit(None).cast("string"))
    assert {v for v in by_id(language.identify(docs), "language").values()} == {("en",)}
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0 and kept.count() == 60


def test_text_is_not_its_own_reference(spark):
    # Made-up junk as the only text of its language, beside a clean text of another rare one.
    r = random.Random(4)
    word = lambda letters: "".join(r.choices(letters, k=r.randint(3, 8)))
    text = lambda letters, n=120: " ".join(word(letters) for _ in range(n))
    rows = [(i, text("abcdefghij"), "en") for i in range(50)] + [(100, text("0123456789#$%"), "xx"), (101, text("klmnopqrst"), "yy")]
    kept = by_id(quality.assess(spark.createDataFrame(rows, "doc_id long, text string, lang string")), "kept")
    assert kept[100] == (False,) and kept[101] == (True,)


def test_words_beside_a_shared_address_stay(spark):
    # The address is made up for the test.
    colours = ["red", "blue", "green", "black", "white", "brown"]
    texts = [f"{c} shoes are sold here, write to shop@mail.example.com for more" for c in colours]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert got == {i: t.replace("shop@mail.example.com", "[EMAIL]") for i, t in enumerate(texts)}


def test_mixing_keeps_a_column_named_copy(spark):
    docs = spark.createDataFrame([(i, "a", "mine") for i in range(50)], "doc_id long, source string, copy string")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and {r["copy"] for r in mixed.collect()} == {"mine"}


def test_mixing_follows_weights(spark, none):
    rows = [(i, "a" if i % 10 else "b", "t") for i in range(20_000)] + [(-1, None, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 5.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights.filter("source <> 'c'"))
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(n) == {"a", "b"} and abs(n["a"] - 10_000) < 400 and abs(n["b"] - 10_000) < 600
    assert mixed.exceptAll(mixing.mix(docs.repartition(5), weights.filter("source <> 'c'"))).count() == 0
    assert mixing.mix(none).count() == 0


def test_archive_audit_finds_each_damage(spark):
    # Records are made up; replicas differ where the test damages them on purpose.
    rows = [(f"f{i % 3}", i, bytes([65 + i % 20]) * 5000) for i in range(600)]
    damaged = [(a, i, b"?" + r[1:] if i == 100 else r) for a, i, r in rows if i != 599]
    schema = "archive string, sequence long, record binary"
    original, replica = spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)
    found = {(r["archive"], r["offset"], r["finding"]) for r in fixity.audit(original, replica).collect()}
    assert found == {("f1", 33 * 5000, "changed"), ("f2", 199 * 5000, "missing")}
    assert fixity.audit(original, original).count() == 0
    assert fixity.audit(original.limit(0), original.limit(0)).count() == 0


def test_archive_audit_reports_one_record_for_a_change_of_length(spark):
    # Made-up records with few different bodies, damaged on purpose.
    head = lambda i: f"WARC/1.1\r\nWARC-Record-ID: <urn:r:{i}>\r\n\r\n".encode()
    rows = [(i, head(i) + bytes([65 + i % 3]) * 4000) for i in range(400)]
    damages = {
        "shorter": [(i, r[:-1] if i == 90 else r) for i, r in rows],
        "longer": [(i, r + b"A" if i == 90 else r) for i, r in rows],
        "missing": [r for r in rows if r[0] != 90],
        "added": [*rows[:90], (400, head(400) + b"B" * 4000), *rows[90:]],
        "emptied": [(i, None if i == 90 else r) for i, r in rows],
        "repeated": [*rows[:91], *rows[90:]],
    }
    # Places are counted anew in each replica, as when its file is read.
    table = lambda kinds: spark.createDataFrame(
        [(kind, n, r) for kind, records in kinds.items() for n, (_, r) in enumerate(records)],
        "archive string, sequence long, record binary",
    )
    found = fixity.audit(table(dict.fromkeys(damages, rows)), table(damages)).collect()
    got = sorted((r["archive"], r["finding"], r["record_id"]) for r in found)
    assert got == [
        ("added", "extra", "<urn:r:400>"),
        ("emptied", "extra", "90"),
        ("emptied", "missing", "<urn:r:90>"),
        ("longer", "changed", "<urn:r:90>"),
        ("missing", "missing", "<urn:r:90>"),
        ("repeated", "extra", "<urn:r:90>"),
        ("shorter", "changed", "<urn:r:90>"),
    ]


def test_pipeline(spark, docs, none):
    import corpus_pipeline as p

    for table in (docs, none):
        for _, stage in p.STAGES[:-1]:
            out = stage(spark, table, "")
            assert out.columns == docs.columns
            table = out
        left = {r["doc_id"] for r in table.collect()}
        assert {r["doc_id"] for r in p.STAGES[-1][1](spark, table, "").collect()} == left
