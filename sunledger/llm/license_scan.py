"""Licenses that texts name, by ordered signature rules.

A rule is a pattern for one way of naming one license, for its address, or for words that only its
own text has. A text is searched with its line ends turned into spaces, and the marks that begin a
line of a code comment with them, since notices are often wrapped. Words that every rule needs, then
one pattern made of all rules, pick the sentences that hold a find; only there the rules are tried one
by one, and a license's rules only where its own name stands.

Where finds overlap, one that lies inside another is dropped, since "GNU General Public License" inside
"GNU Lesser General Public License" names no license of its own; of two that cover the same words the
rule that comes first stands. Everything runs as column expressions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word's characters: ASCII letters and digits, and all beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that are always reported, word for word, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}

#: Label, a text that every mention holds, and the license's names as a pattern, in lower case.
LICENSES = (
    ("agpl-3", "affero", r"(?:gnu )?affero general public license"),
    ("agpl-3", "agpl", r"agpl(?:[ -]?v?3(?:\.0)?)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl", "lgpl", r"lgpl(?:[ -]?v?[23](?:\.[01])?)?"),
    ("gpl-3", "gnu", r"gnu (?:general public license|gpl),? (?:version |v)?3(?:\.0)?"),
    ("gpl-2", "gnu", r"gnu (?:general public license|gpl),? (?:version |v)?2(?:\.0)?"),
    ("gpl", "gnu", r"gnu (?:general public license|gpl)"),
    ("gpl-3", "gpl", r"gpl[ -]?v?3(?:\.0)?"),
    ("gpl-2", "gpl", r"gpl[ -]?v?2(?:\.0)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?,?[ -](?:version |v)?2(?:\.0)?"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit", "mit", r"mit(?:/x11)?"),
    ("bsd-3", "bsd", r"(?:3-clause|new|modified|revised) bsd|bsd[ -]3(?:-clause)?"),
    ("bsd-2", "bsd", r"(?:2-clause|simplified|free) bsd|bsd[ -]2(?:-clause)?"),
    ("bsd", "bsd", r"bsd"),
    ("mpl-2", "mozilla", r"mozilla public license,?(?: version| v\.?)? ?2(?:\.0)?"),
    ("mpl-2", "mpl", r"mpl[ -]?2(?:\.0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("artistic", "artistic", r"artistic license"),
    ("boost", "boost", r"boost software license"),
    ("boost", "bsl", r"bsl-1\.0"),
    ("cc0", "cc0", r"cc0(?:[ -]1\.0)?"),
    ("cc-by-nc-nd", "nc", r"cc[ -]by-nc-nd(?: \d\.\d)?"),
    ("cc-by-nc-sa", "nc", r"cc[ -]by-nc-sa(?: \d\.\d)?"),
    ("cc-by-nc", "nc", r"cc[ -]by-nc(?: \d\.\d)?"),
    ("cc-by-nd", "nd", r"cc[ -]by-nd(?: \d\.\d)?"),
    ("cc-by-sa", "sa", r"cc[ -]by-sa(?: \d\.\d)?"),
    ("cc-by", "by", r"cc[ -]by(?: \d\.\d)?"),
    ("cc-by-nc-nd", "noderiv",
     r"creative commons attribution[ -]non-?commercial[ -]noderiv\w*(?: \d\.\d)?"),
    ("cc-by-nc-sa", "sharealike",
     r"creative commons attribution[ -]non-?commercial[ -]sharealike(?: \d\.\d)?"),
    ("cc-by-nc", "commercial", r"creative commons attribution[ -]non-?commercial(?: \d\.\d)?"),
    ("cc-by-nd", "noderiv", r"creative commons attribution[ -]noderiv\w*(?: \d\.\d)?"),
    ("cc-by-sa", "sharealike", r"creative commons attribution[ -]sharealike(?: \d\.\d)?"),
    ("cc-by", "attribution", r"creative commons attribution(?: \d\.\d)?"),
    ("cc", "creative commons", r"creative commons(?: attribution)?(?:-\w+)*"),
)
#: Licenses whose names are words or names of other things as well.
AMBIGUOUS = frozenset(("mit", "isc", "boost", "artistic"))

#: How sure a mere reference is. An ambiguous name needs "license" after it there.
SEE = 0.7

#: Ways of naming a license, with how sure each is; ``{}`` stands for its names. The first come first.
FORMS = (
    (r"spdx-license-identifier: ?(?:{})(?:-only|-or-later)?", 1.0),
    (r"(?:licen[cs]ed|released|distributed|published|available|provided) under (?:an? |the )?"
     r"(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?", 0.95),
    (r"(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?(?:{})", 0.9),
    (r"(?:you may|permission to) (?:use|copy)[^.]{{0,80}} under (?:an? |the )?(?:{})", 0.9),
    (r"licen[cs]e ?[:=] ?(?:the )?(?:{})", 0.9),
    (r"under (?:an? |the )?(?:terms of (?:the )?)?(?:{}) licen[cs]e", 0.9),
    (r"(?:copy of|text of|see) (?:the )?(?:{})", SEE),
    (r"(?:{}) licen[cs]ed?", 0.6),
)

#: Titles, addresses and sentences of the licenses themselves: label, a text they hold, pattern.
SIGNATURES = (
    ("mit", "granted", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", "modify",
     r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose"),
    ("bsd", "redistribution",
     r"redistribution and use in source and binary forms,? with or without modification"),
    ("bsd-3", "endorse", r"neither the names? of .{0,80} may be used to endorse or promote products"),
    ("agpl-3", "affero", r"gnu affero general public license,? version 3"),
    ("lgpl", "lesser", r"gnu lesser general public license,? version [23]"),
    ("gpl-3", "gnu", r"gnu general public license,? version 3"),
    ("gpl-2", "gnu", r"gnu general public license,? version 2"),
    ("apache-2", "apache", r"apache license,? version 2\.0"),
    ("mpl-2", "mozilla", r"mozilla public license,? version 2\.0"),
    ("gpl-3", "gnu.org", r"gnu\.org/licenses/gpl-3\.0"),
    ("gpl-2", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("agpl-3", "gnu.org", r"gnu\.org/licenses/agpl-3\.0"),
    ("apache-2", "apache.org", r"apache\.org/licenses/license-2\.0"),
    ("mit", "opensource.org", r"opensource\.org/licenses?/mit"),
    ("mpl-2", "mozilla.org", r"mozilla\.org/(?:en-us/)?mpl/2\.0"),
    ("cc0", "creativecommons.org", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by-nc-nd", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc-sa", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc", "creativecommons.org", r"creativecommons\.org/licenses/by-nc(?!-)"),
    ("cc-by-nd", "creativecommons.org", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by-sa", "creativecommons.org", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by", "creativecommons.org", r"creativecommons\.org/licenses/by(?!-)"),
)
SIGNED = 0.95

#: Every form and every signature holds one of these.
TRIGGERS = ("licen", "under ", "subject to", "governed by", "covered by", "copy of", "text of", "see ",
            "redistribution and use", "permission", "endorse or promote", "publicdomain/zero", "/mpl/2.0")

#: White space that becomes one space, with the marks of code comments at the start of a line.
LINE_START = r"\s*[\r\n]\s*(?:(?:[#*;%>|]+|//+|--+|rem)\s+)*|\s{2,}|[^\S ]"

#: Where a text can be cut without cutting a find: no name or form goes on after a full stop and a
#: space, but for "v. 2".
SENTENCE_END = r"(?<!\bv)\. "


class Rule(NamedTuple):
    """One way of naming one license."""

    label: str
    needs: str
    pattern: str
    sure: float


def rules() -> list[Rule]:
    """All rules in order: signatures, then forms, the surest first, each for the licenses as listed."""
    def pattern(form: str, sure: float, label: str, names: str) -> str:
        after = r"(?: |-)licen[cs]e" if sure == SEE and label in AMBIGUOUS else ""
        return rf"\b{form.format(names)}{after}\b"

    return [Rule(label, needs, rf"\b{text}\b", SIGNED) for label, needs, text in SIGNATURES] + [
        Rule(label, needs, pattern(form, sure, label, names), sure)
        for form, sure in FORMS for label, needs, names in LICENSES]


def any_rule() -> str:
    """A pattern that finds something wherever one of the rules does."""
    names = "|".join(names for _, _, names in LICENSES)
    texts = [form.format(names) for form, _ in FORMS] + [text for _, _, text in SIGNATURES]
    return rf"\b(?:{'|'.join(texts)})\b"


def _may_name(sentence: Column) -> Column:
    """Whether a sentence has a find, with the cheap test first."""
    triggers = [F.contains(sentence, F.lit(t)) for t in TRIGGERS]
    return reduce(Column.__or__, triggers) & sentence.rlike(any_rule())


def _finds(sentence: Column) -> Column:
    """All finds of every rule in a sentence: where they start and end, and the rule."""
    known = F.array(*(F.struct(
        F.lit(order).alias("order"), F.lit(rule.needs).alias("needs"),
        F.lit(rule.pattern).alias("pattern"), F.lit(rule.label).alias("label"),
        F.lit(rule.sure).alias("sure")) for order, rule in enumerate(rules())))
    nothing = F.array().cast(
        "array<struct<start:int,back:int,order:int,label:string,sure:double>>")

    def of_rule(rule: Column) -> Column:
        # The texts between the finds tell where each of them starts.
        sizes = F.zip_with(F.split(sentence, rule["pattern"], -1),
                           F.regexp_extract_all(sentence, rule["pattern"], F.lit(0)),
                           lambda gap, find: F.struct(F.length(gap).alias("gap"),
                                                      F.length(find).alias("find")))

        def add(done: Column, size: Column) -> Column:
            start = done["at"] + size["gap"]
            end = start + size["find"]
            find = F.struct(start.alias("start"), (-end).alias("back"), rule["order"].alias("order"),
                            rule["label"].alias("label"), rule["sure"].alias("sure"))
            return F.struct(end.alias("at"), F.when(end.isNull(), done["finds"]).otherwise(
                F.concat(done["finds"], F.array(find))).alias("finds"))

        return F.aggregate(sizes, F.struct(F.lit(0).alias("at"), nothing.alias("finds")), add,
                           lambda done: done["finds"])

    return F.flatten(F.transform(
        F.filter(known, lambda rule: F.contains(sentence, rule["needs"])), of_rule))


def _outermost(finds: Column) -> Column:
    """The labels of finds that don't lie inside another, and how sure the surest of them is.

    Of equal finds the first rule's counts. In order of their starts, the longest first, a find lies
    inside another if one before it ends no earlier.
    """
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0.0).alias("sure"))

    def add(done: Column, find: Column) -> Column:
        return F.when(-find["back"] <= done["end"], done).otherwise(F.struct(
            (-find["back"]).alias("end"),
            F.array_union(done["labels"], F.array(find["label"])).alias("labels"),
            F.greatest(done["sure"], find["sure"]).alias("sure")))

    return F.aggregate(F.array_sort(finds), start, add)


def _phrase_places(text: Column, n_words: Column, phrase: str) -> Column:
    """How often a phrase stands in a text, and the first and last word it begins at."""
    words = phrase.split()
    around = F.split(text, rf"(?i)(?<!{WORD}){GAP.join(words)}(?!{WORD})", -1)
    count = F.size(around) - 1
    return F.struct(
        count.alias("count"),
        F.when(count > 0, F.regexp_count(F.get(around, F.lit(0)), F.lit(WORD + "+"))).alias("first"),
        F.when(count > 0, n_words - len(words) - F.regexp_count(
            F.element_at(around, -1), F.lit(WORD + "+"))).alias("last"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license names in every text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of :data:`PHRASES`), ``first_word`` and
    ``last_word`` (where the first and last of them begin, counted from 0; null without any),
    ``base_labels``, ``labels`` (those and what the rules find; both sorted arrays) and ``score``,
    how sure the surest find is, 0 without any.

    A null text counts as empty and has no words. Repeated rows are scanned each; other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    phrase = "|".join(GAP.join(p.split()) for p in PHRASES)
    gated = docs.select("doc_id", text.alias("text"), text.rlike(f"(?i){phrase}").alias("named"),
                        F.regexp_count(text, F.lit(WORD + "+")).cast("long").alias("n_words"))
    plain = F.lower(F.regexp_replace("text", LINE_START, " "))
    sentences = F.filter(F.split(plain, SENTENCE_END), _may_name)
    places = F.array(*(_phrase_places(F.col("text"), F.col("n_words"), p) for p in PHRASES))
    found = gated.select("doc_id", "n_words", F.when(F.col("named"), places).alias("places"),
                         F.transform(sentences, lambda s: _outermost(_finds(s))).alias("finds"))
    labels = F.array(*(F.when(F.get("places", F.lit(i))["count"] > 0, F.lit(label))
                       for i, label in enumerate(PHRASES.values())))
    none = F.array().cast("array<string>")
    base = F.array_sort(F.array_distinct(F.array_compact(labels)))
    by_rule = F.flatten(F.transform("finds", lambda f: f["labels"]))
    return found.select(
        "doc_id", "n_words",
        F.coalesce(F.aggregate("places", F.lit(0), lambda n, p: n + p["count"]), F.lit(0))
        .cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).cast("long").alias("last_word"),
        base.alias("base_labels"), F.array_sort(F.array_union(base, by_rule)).alias("labels"),
        F.greatest(F.when(F.size(base) > 0, 1.0).otherwise(0.0), F.coalesce(
            F.array_max(F.transform("finds", lambda f: f["sure"])), F.lit(0.0))).alias("score"))
