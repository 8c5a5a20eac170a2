"""License and copyright notices in texts, found by ordered signature rules in Spark SQL alone.

A rule is a regular expression over a text's words, with a keyword that must occur before the
expression is tried. Every license name gives three rules: a grant ("licensed under the ..."),
a title with its version, and the bare name. Usual short spellings and typical sentences of the
license texts have rules of their own. Where findings overlap, one that lies inside a
finding of a stronger kind is dropped, so a grant isn't also reported as a mention.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that are always reported, wherever their words stand one after another.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# label: (keyword, expression for the name). Words are lower case and separated by one blank.
LICENSE_NAMES = {
    "agpl": ("affero", r"(?:gnu )?affero general public licen[cs]e"),
    "lgpl": ("lesser", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    "gpl-notice": ("general public", r"(?:gnu )?general public licen[cs]e"),
    "gnu-gpl": ("gpl", r"(?:gnu )?gpl"),
    "gnu-lgpl": ("lgpl", r"(?:gnu )?lgpl"),
    "gnu-agpl": ("agpl", r"(?:gnu )?agpl"),
    "gfdl": ("free documentation", r"(?:gnu )?free documentation licen[cs]e"),
    "apache": ("apache", r"apache(?: software)? licen[cs]e"),
    "mit": (" mit ", r"mit licen[cs]e"),
    "expat": ("expat", r"expat licen[cs]e"),
    "x11": ("x11", r"x11 licen[cs]e"),
    "bsd-2-clause": ("bsd", r"(?:2|two) clause bsd licen[cs]e"),
    "bsd-3-clause": ("bsd", r"(?:3|three) clause bsd licen[cs]e"),
    "bsd-simplified": ("simplified bsd", r"simplified bsd licen[cs]e"),
    "bsd-new": ("bsd", r"(?:new|modified|revised) bsd licen[cs]e"),
    "bsd": ("bsd", r"bsd licen[cs]e"),
    "isc": (" isc ", r"isc licen[cs]e"),
    "mpl": ("mozilla", r"mozilla public licen[cs]e"),
    "epl": ("eclipse", r"eclipse public licen[cs]e"),
    "eupl": ("european union", r"european union public licen[cs]e"),
    "cddl": ("common development", r"common development and distribution licen[cs]e"),
    "cpl": ("common public", r"common public licen[cs]e"),
    "ibm-public": ("ibm", r"ibm public licen[cs]e"),
    "artistic": ("artistic", r"artistic licen[cs]e"),
    "zlib": ("zlib", r"zlib(?: libpng)? licen[cs]e"),
    "boost": ("boost", r"boost software licen[cs]e"),
    "postgresql": ("postgresql", r"postgresql licen[cs]e"),
    "python": ("python", r"python(?: software foundation)? licen[cs]e"),
    "ruby": ("ruby", r"ruby licen[cs]e"),
    "php": ("php", r"php licen[cs]e"),
    "perl": ("perl", r"perl licen[cs]e"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "beerware": ("beerware", r"beerware licen[cs]e"),
    "openssl": ("openssl", r"openssl licen[cs]e"),
    "ofl": ("open font", r"(?:sil )?open font licen[cs]e"),
    "odbl": ("open database", r"open database licen[cs]e"),
    "odc-by": ("open data commons", r"open data commons attribution licen[cs]e"),
    "pddl": ("public domain dedication", r"public domain dedication and licen[cs]e"),
    "cc0": ("cc0", r"(?:creative commons )?cc0"),
    "cc-zero": ("creative commons", r"creative commons zero"),
    "cc-attribution-sharealike": ("sharealike", r"(?:creative commons )?attribution sharealike"),
    "cc-attribution-share-alike": ("share alike", r"(?:creative commons )?attribution share alike"),
    "cc-attribution-noderivatives": ("noderiv", r"(?:creative commons )?attribution noderiv(?:ative)?s"),
    "cc-attribution-noncommercial": ("noncommercial", r"(?:creative commons )?attribution noncommercial"),
    "cc-attribution-non-commercial": ("non commercial", r"(?:creative commons )?attribution non commercial"),
    "cc-attribution": ("creative commons", r"creative commons attribution"),
    "cc-by-nc-sa": ("cc by nc", r"cc by nc sa"),
    "cc-by-nc-nd": ("cc by nc", r"cc by nc nd"),
    "cc-by-nc": ("cc by nc", r"cc by nc"),
    "cc-by-sa": ("cc by sa", r"cc by sa"),
    "cc-by-nd": ("cc by nd", r"cc by nd"),
    "cc-by": ("cc by", r"cc by"),
    "creative-commons": ("creative commons", r"creative commons(?: licen[cs]e)?"),
    "ogl": ("open government", r"open government licen[cs]e"),
    "public-domain": ("public domain", r"public domain"),
    "upl": ("universal permissive", r"universal permissive licen[cs]e"),
    "ms-pl": ("microsoft", r"microsoft public licen[cs]e"),
    "ms-rl": ("microsoft", r"microsoft reciprocal licen[cs]e"),
    "apple-public": ("apple", r"apple public source licen[cs]e"),
    "academic-free": ("academic free", r"academic free licen[cs]e"),
    "open-software": ("open software", r"open software licen[cs]e"),
    "proprietary": ("proprietary", r"proprietary licen[cs]e"),
    "commercial": ("commercial", r"commercial licen[cs]e"),
}

# Usual short spellings that name a license at once: label, keyword, expression. They count as titles, or as grants after "licensed under".
SPELLINGS = (
    ("gnu-gpl", "gpl", r"(?:gnu )?gplv?[123](?: 0)?"),
    ("gnu-lgpl", "lgpl", r"(?:gnu )?lgplv?[23](?: [01])?"),
    ("gnu-lgpl", "lesser gpl", r"(?:gnu )?lesser gpl"),
    ("gnu-agpl", "agpl", r"(?:gnu )?agplv?3(?: 0)?"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl"),
    ("apache", "apache", r"apache (?:v|version )?[12](?: [01])?(?: licen[cs]ed?)?"),
    ("apache", " asl 2", r"asl 2(?: 0)?"),
    ("mit", " mit ", r"mit licen[cs]ed"),
    ("mit", " mit ", r"licen[cs]e mit(?! licen[cs]e)"),
    ("mit", " mit ", r"mit (?:style|x11) licen[cs]e"),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause(?: simplified)?(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?! licen[cs]e)"),
    ("bsd-2-clause", "freebsd", r"freebsd licen[cs]e"),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause(?: new or revised)?(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?! licen[cs]e)"),
    ("bsd-4-clause", "bsd", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd (?:licen[cs]ed|style licen[cs]e)"),
    ("isc", " isc ", r"isc licen[cs]ed|licen[cs]e isc(?! licen[cs]e)"),
    ("mpl", " mpl", r"mpl ?v?[12](?: [01])?"),
    ("epl", " epl", r"epl ?v?[12](?: 0)?"),
    ("eupl", " eupl", r"eupl(?: ?v?1(?: [012])?)?"),
    ("cddl", " cddl", r"cddl(?: ?v?1(?: [01])?)?"),
    ("artistic", "artistic", r"artistic [12](?: 0)?"),
    ("boost", "boost", r"boost licen[cs]e"),
    ("boost", " bsl 1", r"bsl 1 0"),
    ("python", " psf", r"psf licen[cs]e(?: agreement)?"),
    ("ofl", " ofl", r"(?:sil )?ofl(?: 1 [01])?"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("ms-pl", " ms pl ", r"ms pl"),
    ("ms-rl", " ms rl ", r"ms rl"),
    ("sspl", "server side", r"server side public licen[cs]e"),
    ("busl", "business source", r"business source licen[cs]e"),
)
# Typical sentences of license texts and of the notices they ask for: label, keyword, expression. They count as grants.
SENTENCES = (
    ("mit", "hereby granted free", r"permission is hereby granted free of charge(?! to any person (?:or organization|obtaining a copy of the font))"),
    ("mit", "software is provided as is", r"the software is provided as is without warranty of any kind"),
    ("boost", "hereby granted free", r"permission is hereby granted free of charge to any person or organization"),
    ("ofl", "hereby granted free", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "source and binary forms", r"redistribution and use in source and binary forms"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of (?:\S+ ){1,30}?may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("isc", "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("postgresql", "and its documentation", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("apache", "in compliance with the license", r"you may not use this file except in compliance with the license"),
    ("apache", "apache org", r"(?:www )?apache org licenses license 2 0"),
    ("gpl-notice", "is free software", r"this program is free software you can redistribute it and or modify it"),
    ("gpl-notice", "verbatim copies", r"everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("lgpl", "is free software", r"this library is free software you can redistribute it and or modify it"),
    ("mpl", "source code form", r"this source code form is subject to the terms of the mozilla public license"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you want to", r"do what the fuck you want to(?: public licen[cs]e)?"),
    ("beerware", "buy me a beer", r"you can buy me a beer in return"),
    ("artistic", "intent of this document", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("openssl", "openssl", r"developed by the openssl project for use in the openssl toolkit"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("creative-commons", "creativecommons", r"creativecommons org licenses by(?: nc| nd| sa)*"),
    ("json", "good not evil", r"the software shall be used for good not evil"),
)

# Kinds of rules, strongest first, with the confidence each gives.
_VERSION = r"(?: (?:version|v))? v?\d+(?: \d+)?"
FORMS = (
    (1.0, rf"(?:licen[cs]ed|released|distributed|redistributed|published|available|provided|shared)(?: \S+)? under"
          rf"(?: an?| the)?(?: terms of)?(?: the)? NAME(?:{_VERSION})?"),
    (0.8, rf"NAME{_VERSION}"),
    (0.6, "NAME"),
)
# Notices that name no license: label, keyword, expression, kind.
NOTICES = (
    ("copyright", "copyright", r"copyright(?: c)? (?:\d{4} )+\S+", 1),
    ("copyright", "copyright", r"copyright", 3),
    ("reserved", "rights reserved", r"(?:all|some|no) rights reserved", 2),
    ("spdx", "spdx", r"spdx licen[cs]e identifier \S+", 1),
    ("restricted", "permission", r"without (?:the )?(?:prior |express )*(?:written )?permission", 2),
)
BASE = 0


def rules() -> list[tuple[int, str, str, str]]:
    """Every rule in order: kind (0 for a base phrase, then 1 to 3), label, keyword, expression."""
    out = [(BASE, label, phrase, phrase) for phrase, label in BASE_PHRASES.items()]
    for kind, (_, form) in enumerate(FORMS, 1):
        out += [(kind, label, key, form.replace("NAME", f"(?:{name})")) for label, (key, name) in LICENSE_NAMES.items()]
        if kind < 3:  # a spelling is a title as it stands
            whole = form if kind == 1 else "NAME"
            out += [(kind, label, key, whole.replace("NAME", f"(?:{name})")) for label, key, name in SPELLINGS]
        if kind == 1:
            out += [(kind, label, key, sentence) for label, key, sentence in SENTENCES]
        out += [(kind, label, key, expression) for label, key, expression, k in NOTICES if k == kind]
    return out


def _rule_array() -> Column:
    rows = [
        F.struct(
            F.lit(kind).alias("kind"), F.lit(label).alias("label"), F.lit(key).alias("key"),
            F.lit(f"(?<= )(?:{expression})(?= )").alias("expression"),
        )
        for kind, label, key, expression in rules()
    ]
    return F.array(*rows)


def _findings(words: Column) -> Column:
    """All matches of all rules as (start, end, kind, label); `words` has a blank around every word."""

    def places(rule: Column) -> Column:
        # A mark before each match shows at which word it starts.
        marked = F.split(F.regexp_replace(words, rule["expression"], F.lit("\x01$0")), " ")
        starts = F.filter(
            F.transform(marked, lambda w, i: F.when(w.startswith("\x01"), i - 1)), lambda i: i.isNotNull()
        )
        matches = F.regexp_extract_all(words, rule["expression"], F.lit(0))
        return F.transform(
            starts,
            lambda start, i: F.struct(
                start.alias("start"), (start + F.size(F.split(F.get(matches, i), " "))).alias("end"),
                rule["kind"].alias("kind"), rule["label"].alias("label"),
            ),
        )

    tried = F.filter(_rule_array(), lambda r: F.contains(words, r["key"]) & F.rlike(words, r["expression"]))
    return F.flatten(F.transform(tried, places))


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with the notices in its text.

    Returns doc_id, n_words and notices: an array of start and end (words, from 0), kind, label,
    in order. Words are runs of digits, letters and non-ASCII characters in any case. A null or
    empty text has none; repeated rows get a row each; other columns are ignored.
    """
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    padded = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))
    keys = sorted({key for _, _, key, _ in rules()}, key=len)
    needed = [k for i, k in enumerate(keys) if not any(short in k for short in keys[:i])]
    has_key = F.lit(False)
    for key in needed:
        has_key = has_key | F.contains("words", F.lit(key))
    n_words = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1
    found = (
        docs.select("doc_id", F.lower(F.regexp_replace(padded, gap, " ")).alias("words"))
        .select(
            "doc_id", n_words.cast("bigint").alias("n_words"), F.when(has_key, _findings(F.col("words"))).alias("found"),
            F.monotonically_increasing_id().alias("_row"),
        )
        .select("_row", "doc_id", "n_words", F.explode_outer("found").alias("f"))
        .select("_row", "doc_id", "n_words", "f.*")
    )
    # A finding lies inside a stronger one if that one starts no later and ends no earlier.
    so_far = Window.partitionBy("_row").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.coalesce(F.max(F.when(F.col("kind").between(1, k - 1), F.col("end"))).over(so_far), F.lit(0)) for k in (2, 3)]
    inside = F.when(F.col("kind") == 2, reach[0]).when(F.col("kind") == 3, reach[1]).otherwise(0) >= F.col("end")
    kept = found.withColumn("_inside", F.coalesce(inside, F.lit(False)))
    notice = F.when(F.col("start").isNotNull() & ~F.col("_inside"), F.struct("start", "end", "kind", "label"))
    by_row = kept.groupBy("_row", "doc_id", "n_words").agg(F.array_sort(F.collect_list(notice)).alias("notices"))
    return by_row.drop("_row")


def confidence(notices: Column) -> Column:
    """From 0 to 1: how strong the strongest notice is; a base phrase alone counts as a bare name."""
    worth = F.create_map(*[F.lit(x) for kind, (score, _) in enumerate(FORMS, 1) for x in (kind, score)])
    scores = F.transform(notices, lambda n: F.coalesce(F.try_element_at(worth, n["kind"]), F.lit(FORMS[-1][0])))
    return F.coalesce(F.array_max(scores), F.lit(0.0))
