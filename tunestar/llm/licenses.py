"""License mentions in texts, by ordered signature rules in Spark's own functions.

Texts become lower-case words joined by single blanks.  A text that has none of the rules'
keywords is done; otherwise a rule runs only where its own keyword occurs.  Rules are ordered:
full license texts first, then identifiers, grants, notices and bare names.  A detection that
lies inside another one is dropped if the other is longer or comes from an earlier rule.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases whose every occurrence counts, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, keyword, and the name as a pattern over lower-case words.
NAMES = [
    ("mit", "mit", "mit( x11)? licen[cs]e"),
    ("mit-0", "mit", "mit( no attribution| 0) licen[cs]e"),
    ("apache-2.0", "apache", "apache (software )?licen[cs]e( version)? (v2|2)( 0)?"),
    ("apache-1.1", "apache", "apache software licen[cs]e( version)? 1 1"),
    ("apache", "apache", "apache (software )?licen[cs]e"),
    ("gpl-2.0", "general public", "(gnu )?general public licen[cs]e( gpl)?( version)? (v2|2)( 0)?"),
    ("gpl-3.0", "general public", "(gnu )?general public licen[cs]e( gpl)?( version)? (v3|3)( 0)?"),
    ("gpl", "general public", "(gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "gnu gpl( v?[23])?"),
    ("lgpl-2.1", "general public", "(gnu )?lesser general public licen[cs]e( version)? (v2|2) 1"),
    ("lgpl-3.0", "general public", "(gnu )?lesser general public licen[cs]e( version)? (v3|3)( 0)?"),
    ("lgpl", "general public", "(gnu )?(lesser|library) general public licen[cs]e"),
    ("agpl-3.0", "affero", "(gnu )?affero general public licen[cs]e( version)?( v?3( 0)?)?"),
    ("gfdl", "documentation", "(gnu )?free documentation licen[cs]e"),
    ("bsd-2-clause", "bsd", "(simplified|freebsd|2 clause|two clause) bsd licen[cs]e|bsd (2|two) clause( licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(new|modified|revised|3 clause|three clause) bsd licen[cs]e|bsd (3|three) clause( licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(original|4 clause|four clause) bsd licen[cs]e|bsd (4|four) clause( licen[cs]e)?"),
    ("bsd", "bsd", "bsd( style)? licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e( version)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e( version)? (v2|2)( 0)?"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl-1.0", "eclipse", "eclipse public licen[cs]e( version)? (v1|1)( 0)?"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e( version)? (v2|2)( 0)?"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("edl-1.0", "eclipse", "eclipse distribution licen[cs]e"),
    ("cddl", "common development", "common development and distribution licen[cs]e"),
    ("cpl-1.0", "common public", "common public licen[cs]e"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("artistic-2.0", "artistic", "artistic licen[cs]e 2( 0)?"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("boost-1.0", "boost", "boost software licen[cs]e"),
    ("zlib", "zlib", "zlib( libpng)? licen[cs]e"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "what the", "do what the f[a-z]* you want to public licen[cs]e"),
    ("psf-2.0", "python", "python software foundation licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("ofl-1.1", "open font", "(sil )?open font licen[cs]e"),
    ("odbl-1.0", "database", "open database licen[cs]e"),
    ("odc-by", "data commons", "open data commons attribution licen[cs]e"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa( open source)? licen[cs]e"),
    ("busl-1.1", "business source", "business source licen[cs]e"),
    ("sspl-1.0", "server side", "server side public licen[cs]e"),
    ("elastic-2.0", "elastic", "elastic licen[cs]e"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc( [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd( [1-4] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa( [1-4] [05])?"),
    ("cc-by", "cc by", "cc by( [1-4] [05])?"),
    ("cc-by-nc-nd", "commons", "creative commons attribution non ?commercial no ?deriv[a-z]*"),
    ("cc-by-nc-sa", "commons", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv[a-z]*"),
    ("cc-by", "commons", "creative commons attribution"),
]

MARK = "\x03"  # stands before the identifiers of SPDX lines
LATER = "( only| or later)?"

# Label and SPDX identifier, as a pattern over lower-case words.
IDENTIFIERS = [
    ("mit", "mit"), ("mit-0", "mit 0"), ("apache-1.1", "apache 1 1"), ("apache-2.0", "apache 2 0"),
    ("gpl-1.0", f"gpl 1 0{LATER}"), ("gpl-2.0", f"gpl 2 0{LATER}"), ("gpl-3.0", f"gpl 3 0{LATER}"),
    ("lgpl-2.0", f"lgpl 2 0{LATER}"), ("lgpl-2.1", f"lgpl 2 1{LATER}"), ("lgpl-3.0", f"lgpl 3 0{LATER}"),
    ("agpl-1.0", f"agpl 1 0{LATER}"), ("agpl-3.0", f"agpl 3 0{LATER}"), ("gfdl", f"gfdl 1 [1-3]( no invariants| invariants)?{LATER}"),
    ("0bsd", "0bsd"), ("bsd-1-clause", "bsd 1 clause"), ("bsd-2-clause", "bsd 2 clause( patent| views)?"),
    ("bsd-3-clause", "bsd 3 clause( clear| attribution| lbnl)?"), ("bsd-4-clause", "bsd 4 clause( uc)?"), ("isc", "isc"),
    ("mpl-1.0", "mpl 1 0"), ("mpl-1.1", "mpl 1 1"), ("mpl-2.0", "mpl 2 0( no copyleft exception)?"), ("epl-1.0", "epl 1 0"), ("epl-2.0", "epl 2 0"),
    ("cddl", "cddl 1 [01]"), ("cpl-1.0", "cpl 1 0"), ("eupl", "eupl 1 [0-2]"), ("artistic", "artistic 1 0( perl| cl8)?"),
    ("artistic-2.0", "artistic 2 0"), ("boost-1.0", "bsl 1 0"), ("zlib", "zlib( acknowledgement)?"), ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"), ("psf-2.0", "(psf|python) 2 0"), ("php", "php 3 01?"), ("ruby", "ruby"), ("postgresql", "postgresql"),
    ("openssl", "openssl"), ("ofl-1.1", "ofl 1 1( no rfn| rfn)?"), ("odbl-1.0", "odbl 1 0"), ("odc-by", "odc by 1 0"), ("ms-pl", "ms pl"),
    ("ms-rl", "ms rl"), ("ncsa", "ncsa"), ("busl-1.1", "busl 1 1"), ("sspl-1.0", "sspl 1 0"), ("elastic-2.0", "elastic 2 0"),
    ("cc0-1.0", "cc0 1 0"), *[(f"cc-{kind}", f"cc {kind.replace('-', ' ')} [1-4] [05]( (?!and |or )[a-z]{{2,3}})?")
                              for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")],
]

# Sentences of the license texts themselves.
TEXTS = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "permission", "the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "apache", "apache license version 2 0 january 2004"),
    ("bsd", "redistribut", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the name of [^.]{1,80}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("gpl", "redistribut", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "verbatim", "everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("lgpl", "redistribut", "this library is free software you can redistribute it and or modify it"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("boost-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("public-domain", "public domain", "(released|placed|dedicated) (in)?to the public domain"),
    ("proprietary", "all rights", "all rights reserved"),
    ("proprietary", "confidential", "(confidential and proprietary|proprietary and confidential)"),
]

# How names are used: pattern around a name, and how sure a detection is.
USES = [
    (r"spdx license identifier {}", 1.0),
    (r"(licensed|released|distributed|published|available|provided) under (the )?(terms of )?(the )?{}", 0.95),
    (r"(subject to|governed by|covered by|according to) (the )?(terms of )?(the )?{}", 0.9),
    (r"{}", 0.7),
]


@dataclass(frozen=True)
class Rule:
    """A signature; each of its matches has ``keyword``, from the start of a word on."""
    order: int
    label: str
    keyword: str
    pattern: str
    sure: float


def with_identifiers_marked(words: Column) -> Column:
    """``words`` with a mark in place of the word before each identifier of an SPDX line.

    That word is the last one of the line's tag, or the "and" or "or" between identifiers.
    """
    names = "|".join(sorted((name for _, name in IDENTIFIERS), key=len, reverse=True))
    exception = "( with [a-z]+( exception| syscall note)( [0-9])*)?"
    line = f"((?<= )spdx license (?=identifier )|\\G)(?:identifier|and|or) (({names}){exception} )"
    return F.when(F.contains(words, F.lit(" spdx ")), F.regexp_replace(words, line, f"$1{MARK} $2")).otherwise(words)


def rules() -> list[Rule]:
    """All rules in order: license texts, SPDX identifiers, then each use of every name."""
    found = [(label, keyword, text, 1.0) for label, keyword, text in TEXTS]
    found += [(label, "spdx license", f"(spdx license )?{MARK} ({name})", 1.0) for label, name in IDENTIFIERS]
    found += [(label, keyword, use.format(f"({name})"), sure) for use, sure in USES for label, keyword, name in NAMES]
    return [Rule(i, label, keyword, f"(?<= )({pattern})(?= )", sure) for i, (label, keyword, pattern, sure) in enumerate(found)]


def gate(signatures: list[Rule]) -> str:
    """A pattern that every text has in its words if a rule or a base phrase can match there."""
    return f" ({'|'.join(sorted({r.keyword for r in signatures} | set(PHRASES)))})"


def starts_and_ends(words: Column, pattern: Column) -> Column:
    """Word ranges (end exclusive) of a pattern in blank-separated ``words`` with outer blanks."""
    marked = F.split(F.trim(F.regexp_replace(words, pattern, F.lit("\x01$0\x02"))), " ")
    at = F.transform(marked, lambda w, i: F.struct(i.alias("i"), w.startswith("\x01").alias("first"), w.endswith("\x02").alias("last")))
    firsts = F.transform(F.filter(at, lambda w: w["first"]), lambda w: w["i"])
    lasts = F.transform(F.filter(at, lambda w: w["last"]), lambda w: w["i"] + 1)
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("start"), b.alias("end")))


DETECTION = "struct<start:int,end:int,rule:int,label:string,sure:double>"


def detections(words: Column, signatures: list[Rule]) -> Column:
    """Every rule's matches, gated by the rule's keyword."""
    table = F.array(*[F.struct(F.lit(r.order).alias("rule"), F.lit(r.label).alias("label"), F.lit(f" {r.keyword}").alias("keyword"),
                               F.lit(r.pattern).alias("pattern"), F.lit(r.sure).alias("sure")) for r in signatures])
    gated = F.filter(table, lambda r: F.contains(words, r["keyword"]) & F.regexp_like(words, r["pattern"]))
    return F.flatten(F.transform(gated, lambda r: F.transform(starts_and_ends(words, r["pattern"]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), r["rule"].alias("rule"), r["label"].alias("label"), r["sure"].alias("sure")))))


def outermost(found: Column) -> Column:
    """Detections that lie in no other one that is longer or of an earlier rule.

    In the order of start, then longer, then earlier rule, a detection lies in one before it
    exactly if it does not end beyond all of them.
    """
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("back"), d["rule"].alias("rule"), d.alias("d"))))
    start = F.struct(F.lit(0).alias("reach"), F.expr(f"cast(array() as array<{DETECTION}>)").alias("kept"))
    return F.aggregate(ordered, start, lambda acc, x: F.when(x["d"]["end"] > acc["reach"], F.struct(
        x["d"]["end"].alias("reach"), F.concat(acc["kept"], F.array(x["d"])).alias("kept"))).otherwise(acc), lambda acc: acc["kept"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", signatures: list[Rule] | None = None) -> DataFrame:
    """(id, n_words, phrases, detections) of every document.

    ``phrases`` holds (start, label) of every place of the base phrases, ``detections`` the
    rules' word ranges that are left after suppression.  NULL and empty texts have no words and
    nothing found.  Each row is judged alone, so repeated rows repeat their result.
    """
    signatures = signatures or rules()
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.concat(F.lit(" "), F.trim(F.translate(F.regexp_replace(text, SEPARATORS, " "), UPPER, LOWER)), F.lit(" "))
    docs = docs.select(id_col, F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), words.alias("_words"))
    docs = docs.select(id_col, "n_words", F.when(F.col("_words").rlike(gate(signatures)), with_identifiers_marked(F.col("_words"))).alias("_words"))
    w = F.col("_words")
    none = F.expr("cast(array() as array<struct<start:int,label:string>>)")

    def places(phrase: str, label: str) -> Column:
        spans = starts_and_ends(w, F.lit(f"(?<= ){phrase}(?= )"))
        return F.when(F.contains(w, F.lit(phrase)), F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(label).alias("label")))).otherwise(none)
    phrases = F.flatten(F.array(*[places(p, label) for p, label in PHRASES.items()]))
    return docs.select(
        id_col, "n_words", F.when(w.isNotNull(), phrases).otherwise(none).alias("phrases"),
        F.when(w.isNotNull(), outermost(detections(w, signatures))).otherwise(F.expr(f"cast(array() as array<{DETECTION}>)")).alias("detections"))
