"""Licence notices in documents, by a positional index of their rarest words.

Most words of a licence notice are everywhere, but each notice has a phrase it
cannot do without, and that phrase has a word that few documents use. The index
holds each notice under that word, with the word's place in it. A document looks
up only the places of such words; subtracting the place in the notice gives where
the notice would begin. There its other words are compared position by position,
and it counts if the whole phrase is there. Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Label, whether its phrase belongs to the basic report, text of the notice up to the phrase, the phrase, what follows.
NOTICES = [
    ("mit", True, "released under the", "mit license", ""),
    ("apache", True, "licensed under the", "apache license", "version 2 0"),
    ("gpl", True, "this work is licensed under the gnu", "general public license", "version 3"),
    ("mit", False, "", "permission is hereby granted free of charge", "to any person obtaining a copy of this software"),
    ("bsd", False, "", "redistribution and use in source and binary forms", "with or without modification are permitted"),
    ("cc-by", False, "licensed under", "cc by 4 0", ""),
    ("cc-by-nc", False, "licensed under", "cc by nc", "4 0"),
    ("cc-by-sa", False, "licensed under", "cc by sa", "4 0"),
    ("mpl", False, "subject to the terms of the", "mozilla public license", "v 2 0"),
    ("isc", False, "", "permission to use copy modify and or distribute this software", "for any purpose"),
]
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: F.Column) -> F.Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def document_counts(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many documents each word of a notice's phrase occurs, over all documents."""
    known = F.array(*(F.lit(w) for w in sorted({w for n in NOTICES for w in n[3].split()})))
    found = F.array_intersect(F.transform(words_of(F.col(text)), F.lower), known)
    rows = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return {r[0]: r[1] for r in rows}


def postings(counts: dict[str, int]) -> F.Column:
    """The index: each notice with the rarest word of its phrase and that word's place in the notice."""
    rows = []
    for i, (label, basic, before, phrase, after) in enumerate(NOTICES):
        notice, at = f"{before} {phrase} {after}".split(), len(before.split())
        rare = min(phrase.split(), key=lambda w: (counts.get(w, 0), w))
        rows.append(F.struct(
            F.lit(rare).alias("word"), F.lit(at + phrase.split().index(rare)).alias("place"),
            F.lit(label).alias("label"), F.lit(basic).alias("basic"),
            F.array(*map(F.lit, notice)).alias("notice"), F.lit(at).alias("phrase_at"),
            F.array(*map(F.lit, phrase.split())).alias("phrase")))
    return F.array(*rows)


def find_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``: label, basic, at, score of each notice found.

    ``at`` is the word, from 0, at which its phrase begins; ``score`` is the
    share of the notice's words that stand at their places. A phrase repeated
    in a text gives one entry per place. A null text has no words.
    """
    index = postings(document_counts(docs, text))
    rare = F.transform(index, lambda p: p["word"])
    words = F.col("_words")

    def same_place(hit):
        return F.size(F.filter(
            F.transform(hit["notice"], lambda w, i: F.lower(F.get(words, hit["begin"] + i)) == w), lambda same: same))

    places = F.filter(F.transform(words, lambda w, i: F.struct(F.lower(w).alias("word"), i.alias("at"))),
                      lambda x: F.array_contains(F.col("_rare"), x["word"]))
    begins = F.flatten(F.transform(places, lambda x: F.transform(
        F.filter(F.col("_index"), lambda p: p["word"] == x["word"]),
        lambda p: F.struct((x["at"] - p["place"]).alias("begin"), *(p[f].alias(f) for f in ("label", "basic", "notice", "phrase_at", "phrase"))))))
    verified = F.filter(begins, lambda h: (h["begin"] + h["phrase_at"] >= 0) & (
        F.transform(F.slice(words, F.greatest(F.lit(1), h["begin"] + h["phrase_at"] + 1), F.size(h["phrase"])),
                    lambda w: F.translate(w, UPPER, LOWER)) == h["phrase"]))
    notices = F.transform(verified, lambda h: F.struct(
        h["label"].alias("label"), h["basic"].alias("basic"), (h["begin"] + h["phrase_at"]).cast("long").alias("at"),
        (same_place(h) / F.size(h["notice"])).alias("score")))
    none = F.array().cast("array<struct<label:string,basic:boolean,at:bigint,score:double>>")
    return (docs.withColumn("_words", words_of(F.col(text))).withColumn("_index", index).withColumn("_rare", rare)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("notices", F.when(F.arrays_overlap(F.transform("_words", F.lower), "_rare"), notices).otherwise(none))
            .drop("_words", "_index", "_rare"))


def licence_report(spark, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    basic = F.filter("notices", lambda n: n["basic"])
    at = F.transform(basic, lambda n: n["at"])
    return find_notices(docs).select(
        "doc_id", "n_words", F.size(basic).cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"), labels(basic).alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"))
