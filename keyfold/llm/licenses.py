"""Find licence statements in texts by ordered signature rules.

Every licence is described by hand-written patterns of its name. Three kinds of signature come of
each, in order of trust: a machine-readable tag, a grant ("released under the ..."), and the bare name.
The usual notices that need not name their licence are known by their wording, which counts as a bare
name. "All rights reserved" says nothing of its own where it stands close to a licence.
A rule runs only on texts that hold its keyword at the start of a word, and the words of its kind.
Where detections overlap, one that lies within another of at least its trust is dropped, so
``licensed under the mit license`` is one detection.

Everything is one projection of Spark's own functions: no Python runs on the executors and nothing
is shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that always give their label, wherever their words stand consecutively.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword, and the licence's name as a pattern over lower-case words with single spaces.
# Every match of the pattern holds the keyword, and a word begins where the keyword begins.
LICENSES = (
    ("agpl-3.0", "affero", r"gnu affero general public licen[sc]e( v3| (v|version )?3( 0)?)?( or later)?"),
    ("agpl-3.0", "agpl", r"agpl ?(v ?)?3( 0)?( only| or later)?"),
    ("gpl-1.0", "general public", r"gnu general public licen[sc]e (v|version )1( 0)?( or later)?"),
    ("gpl-2.0", "general public", r"gnu general public licen[sc]e (v|version )2( 0)?( or later)?"),
    ("gpl-3.0", "general public", r"gnu general public licen[sc]e (v|version )3( 0)?( or later)?"),
    ("gpl", "general public", r"gnu general public licen[sc]e"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl ?(v ?|version )?2( 0)?( only| or later)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl ?(v ?|version )?3( 0)?( only| or later)?"),
    ("gpl", "gpl", r"(gnu )?gpl"),
    ("agpl", "agpl", r"(gnu )?agpl"),
    ("lgpl", "lgpl", r"(gnu )?lgpl"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[sc]e (v|version )2 1( or later)?"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public licen[sc]e (v|version )3( 0)?( or later)?"),
    ("lgpl", "lesser", r"gnu lesser general public licen[sc]e"),
    ("lgpl-2.0", "library general", r"gnu library general public licen[sc]e( (v|version )2( 0)?)?"),
    ("lgpl-2.1", "lgpl", r"lgpl ?(v ?)?2 1( only| or later)?"),
    ("lgpl-3.0", "lgpl", r"lgpl ?(v ?)?3( 0)?( only| or later)?"),
    ("gfdl", "free documentation", r"gnu free documentation licen[sc]e( (v|version )1 [123])?"),
    ("apache-1.1", "apache", r"apache (software )?licen[sc]e (v|version )?1 1"),
    ("apache-2.0", "apache", r"apache (software )?licen[sc]e (v ?|version )?2( 0)?"),
    ("apache-2.0", "apache", r"apache 2( 0)?( licen[sc]e)?"),
    ("apache", "apache", r"apache (software )?licen[sc]e"),
    ("mit", "mit ", r"(the )?mit licen[sc]e"),
    ("mit-0", "mit ", r"mit (0|no attribution)( licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(simplified bsd|bsd 2 clause|2 clause bsd)( licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(new bsd|modified bsd|bsd 3 clause|3 clause bsd)( licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(original bsd|bsd 4 clause|4 clause bsd)( licen[sc]e)?"),
    ("0bsd", "bsd", r"(zero clause bsd|bsd zero clause)( licen[sc]e)?"),
    ("0bsd", "0bsd", r"0bsd( licen[sc]e)?"),
    ("bsd", "bsd", r"bsd licen[sc]e"),
    ("isc", "isc ", r"isc licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (v|version )?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e (v|version )?2( 0)?"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e (v|version )?1( 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e (v|version )?2( 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[sc]e"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e( (v|version )?1 2)?"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e( (v|version )?1( [01])?)?"),
    ("cpl-1.0", "common public", r"common public licen[sc]e( (v|version )?1( 0)?)?"),
    ("cpal-1.0", "common public attribution", r"common public attribution licen[sc]e"),
    ("osl-3.0", "open software", r"open software licen[sc]e( (v|version )?3( 0)?)?"),
    ("afl-3.0", "academic free", r"academic free licen[sc]e( (v|version )?3( 0)?)?"),
    ("ecl-2.0", "educational community", r"educational community licen[sc]e( (v|version )?2( 0)?)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e (v|version )?1( 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e( (v|version )?2( 0)?)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e( (v|version )?1( 0)?)?"),
    ("busl-1.1", "business source", r"business source licen[sc]e( (v|version )?1 1)?"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e( (v|version )?2( 0)?)?"),
    ("sspl-1.0", "server side", r"server side public licen[sc]e( (v|version )?1)?"),
    ("zlib", "zlib", r"zlib( libpng)? licen[sc]e"),
    ("libpng", "libpng", r"libpng licen[sc]e"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa( open source)? licen[sc]e"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e( (v|version )?2( 0)?)?"),
    ("php-3.01", "php", r"php licen[sc]e( (v|version )?3 0?1)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl( licen[sc]e)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("unicode", "unicode", r"unicode licen[sc]e( agreement| (v|version )?3)?"),
    ("w3c", "w3c", r"w3c (software )?(notice and )?licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("ofl-1.1", "open font", r"(sil )?open font licen[sc]e( (v|version )?1 1)?"),
    ("odbl-1.0", "open database", r"open (data commons open )?database licen[sc]e( (v|version )?1( 0)?)?"),
    ("odc-by-1.0", "data commons", r"open data commons attribution licen[sc]e( (v|version )?1( 0)?)?"),
    ("cc0-1.0", "cc0", r"cc0( (v|version )?1( 0)?)?( universal)?( licen[sc]e)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd( licen[sc]e)?( [1234]( [05])?)?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa( licen[sc]e)?( [1234]( [05])?)?"),
    ("cc-by-nc", "cc by", r"cc by nc( licen[sc]e)?( [1234]( [05])?)?"),
    ("cc-by-nd", "cc by", r"cc by nd( licen[sc]e)?( [1234]( [05])?)?"),
    ("cc-by-sa", "cc by", r"cc by sa( licen[sc]e)?( [1234]( [05])?)?"),
    ("cc-by", "cc by", r"cc by( licen[sc]e)?( [1234]( [05])?)?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(ative|ative work)?s"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(ative|ative work)?s"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("aladdin", "aladdin", r"aladdin free public licen[sc]e"),
    ("apsl-2.0", "apple public", r"apple public source licen[sc]e( (v|version )?2( 0)?)?"),
    ("beerware", "beerware", r"beerware( licen[sc]e)?"),
    ("bittorrent-1.1", "bittorrent", r"bittorrent open source licen[sc]e( (v|version )?1 [01])?"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model licen[sc]e( (v|version )?1( 0 0)?)?"),
    ("bsd-3-clause-clear", "clear bsd", r"clear bsd licen[sc]e"),
    ("catosl-1.1", "computer associates", r"computer associates trusted open source licen[sc]e( (v|version )?1 1)?"),
    ("cdla-permissive", "community data", r"community data licen[sc]e agreement permissive( (v|version )?[12]( 0)?)?"),
    ("cdla-sharing", "community data", r"community data licen[sc]e agreement sharing( (v|version )?1( 0)?)?"),
    ("cecill", "cecill", r"cecill( free software)? licen[sc]e( agreement)?( (v|version )?[12]( [01])?)?"),
    ("cecill-b", "cecill b", r"cecill b( free software)? licen[sc]e"),
    ("cecill-c", "cecill c", r"cecill c( free software)? licen[sc]e"),
    ("cern-ohl", "cern open", r"cern open hardware licen[sc]e( (v|version )?[12]( [012])?)?"),
    ("clartistic", "clarified artistic", r"clarified artistic licen[sc]e"),
    ("cnri-python", "cnri", r"cnri (open source |python )?licen[sc]e( agreement)?"),
    ("commons-clause", "commons clause", r"commons clause( licen[sc]e condition)?"),
    ("condor-1.1", "condor", r"condor public licen[sc]e( (v|version )?1 [01])?"),
    ("cua-opl-1.0", "cua office", r"cua office public licen[sc]e( (v|version )?1( 0)?)?"),
    ("ecos-2.0", "ecos", r"ecos licen[sc]e( (v|version )?2( 0)?)?"),
    ("efl-2.0", "eiffel forum", r"eiffel forum licen[sc]e( (v|version )?[12]( 0)?)?"),
    ("entessa", "entessa", r"entessa public licen[sc]e( (v|version )?1( 0)?)?"),
    ("etalab-2.0", "etalab", r"etalab open licen[sc]e( (v|version )?2( 0)?)?"),
    ("eudatagrid", "eu datagrid", r"eu datagrid software licen[sc]e"),
    ("frameworx-1.0", "frameworx", r"frameworx open licen[sc]e( (v|version )?1( 0)?)?"),
    ("freetype", "freetype", r"freetype (project )?licen[sc]e"),
    ("hippocratic", "hippocratic", r"hippocratic licen[sc]e( (v|version )?[123]( [01])?)?"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer"),
    ("ijg", "independent jpeg", r"independent jpeg group licen[sc]e"),
    ("imagemagick", "imagemagick", r"imagemagick licen[sc]e"),
    ("intel", "intel open", r"intel open source licen[sc]e"),
    ("ipa", "ipa font", r"ipa font licen[sc]e( agreement)?( (v|version )?1( 0)?)?"),
    ("ipl-1.0", "ibm public", r"ibm public licen[sc]e( (v|version )?1( 0)?)?"),
    ("jasper-2.0", "jasper", r"jasper licen[sc]e( (v|version )?2( 0)?)?"),
    ("json", "json licen", r"json licen[sc]e"),
    ("lal-1.3", "free art", r"free art licen[sc]e( (v|version )?1 [23])?"),
    ("llama-2", "llama 2", r"llama 2 community licen[sc]e( agreement)?"),
    ("llama-3", "llama 3", r"llama 3( [123])? community licen[sc]e( agreement)?"),
    ("lpl-1.02", "lucent", r"lucent public licen[sc]e( (v|version )?1( 02?)?)?"),
    ("lppl", "latex project", r"latex project public licen[sc]e( (v|version )?1( [0123][ac]?)?)?"),
    ("miros", "miros", r"miros licen[sc]e"),
    ("motosoto", "motosoto", r"motosoto open source licen[sc]e"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("mulan-psl", "mulan", r"mulan permissive software licen[sc]e( (v|version )?[12]( 0)?)?"),
    ("multics", "multics", r"multics licen[sc]e"),
    ("nasa-1.3", "nasa open", r"nasa open source agreement( (v|version )?1 3)?"),
    ("naumen", "naumen", r"naumen public licen[sc]e"),
    ("ngpl", "nethack", r"nethack general public licen[sc]e"),
    ("nokia", "nokia open", r"nokia open source licen[sc]e"),
    ("npl", "netscape", r"netscape public licen[sc]e( (v|version )?1( [01])?)?"),
    ("nposl-3.0", "non profit open", r"non profit open software licen[sc]e( (v|version )?3( 0)?)?"),
    ("oclc-2.0", "oclc", r"oclc research public licen[sc]e( (v|version )?2( 0)?)?"),
    ("ogl-uk", "open government", r"open government licen[sc]e( (v ?|version )?[123]( 0)?)?"),
    ("ogtsl", "open group test", r"open group test suite licen[sc]e"),
    ("openldap", "openldap", r"openldap public licen[sc]e( (v|version )?2( [0-8])?)?"),
    ("openrail", "openrail", r"openrail( m)?( licen[sc]e)?"),
    ("opubl-1.0", "open publication", r"open publication licen[sc]e( (v|version )?1( 0)?)?"),
    ("parity", "parity public", r"parity public licen[sc]e( (v|version )?[67]( 0)?( 0)?)?"),
    ("pddl-1.0", "public domain", r"public domain dedication and licen[sc]e( (v|version )?1( 0)?)?"),
    ("polyform-noncommercial", "polyform", r"polyform noncommercial licen[sc]e( 1 0 0)?"),
    ("polyform-small-business", "polyform", r"polyform small business licen[sc]e( 1 0 0)?"),
    ("prosperity", "prosperity public", r"prosperity public licen[sc]e( (v|version )?[23]( 0)?( 0)?)?"),
    ("qpl-1.0", "q public", r"q public licen[sc]e( (v|version )?1( 0)?)?"),
    ("rpl-1.5", "reciprocal public", r"reciprocal public licen[sc]e( (v|version )?1( [15])?)?"),
    ("rpsl-1.0", "realnetworks", r"realnetworks public source licen[sc]e( (v|version )?1( 0)?)?"),
    ("rscpl", "ricoh", r"ricoh source code public licen[sc]e"),
    ("simpl-2.0", "simple public", r"simple public licen[sc]e( (v|version )?2( 0)?)?"),
    ("sissl", "sun industry", r"sun industry standards source licen[sc]e( (v|version )?1 [12])?"),
    ("sleepycat", "sleepycat", r"sleepycat( public)? licen[sc]e"),
    ("spl-1.0", "sun public", r"sun public licen[sc]e( (v|version )?1( 0)?)?"),
    ("tcl", "tcl", r"tcl( tk)? licen[sc]e"),
    ("upl-1.0", "universal permissive", r"universal permissive licen[sc]e( (v|version )?1( 0)?)?"),
    ("vim", "vim licen", r"vim licen[sc]e"),
    ("vsl-1.0", "vovida", r"vovida software licen[sc]e( (v|version )?1( 0)?)?"),
    ("watcom-1.0", "sybase open", r"sybase open watcom public licen[sc]e( (v|version )?1( 0)?)?"),
    ("wxwindows", "wxwindows", r"wxwindows library licen[sc]e( (v|version )?3( 1)?)?"),
    ("zpl", "zope", r"zope public licen[sc]e( (v|version )?[12]( [01])?)?"),
    ("public-domain", "public domain", r"(dedicated to|placed in|released into|in) the public domain"),
    ("proprietary", "rights reserved", r"all rights reserved"),
)

_PUBLISHED = r"general public licen[sc]e as published by the free software foundation (either )?version"

# Label, keyword and pattern of what licences and their notices say, in the same form.
WORDINGS = (
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("isc", "permission to use", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "permission to use", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2.0", "unless required by", r"unless required by applicable law or agreed to in writing software distributed under the licen[sc]e is distributed on an as is basis"),
    ("gpl-2.0", "general public", rf"gnu {_PUBLISHED} 2"),
    ("gpl-3.0", "general public", rf"gnu {_PUBLISHED} 3"),
    ("lgpl-2.1", "lesser", rf"gnu lesser {_PUBLISHED} 2 1"),
    ("lgpl-3.0", "lesser", rf"gnu lesser {_PUBLISHED} 3"),
    ("agpl-3.0", "affero", rf"gnu affero {_PUBLISHED} 3"),
    ("apache-2.0", "see the licen", r"see the licen[sc]e for the specific language governing permissions and limitations under the licen[sc]e"),
    ("artistic-1.0", "the intent of this", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("beerware", "as long as you retain", r"as long as you retain this notice you can do whatever you want with this stuff"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("bsl-1.0", "permission is hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("busl-1.1", "the licensor hereby", r"the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("cc0-1.0", "to the extent possible", r"to the extent possible under law [^ ]+( [^ ]+){0,9}? ha(s|ve) waived all copyright"),
    ("cddl-1.0", "the contents of this", r"the contents of this file are subject to the terms of the common development and distribution licen[sc]e"),
    ("elastic-2.0", "you may not provide", r"you may not provide the software to third parties as a hosted or managed service"),
    ("epl-1.0", "this program and", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e (v|version )?1 0"),
    ("epl-2.0", "this program and", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e (v|version )?2 0"),
    ("fair", "usage of the works", r"usage of the works is permitted provided that this instrument is retained with the works"),
    ("fsfap", "copying and distribution", r"copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("fsful", "the free software foundation gives", r"the free software foundation gives unlimited permission to copy distribute and modify it"),
    ("hpnd", "permission to use", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("ijg", "this software is based", r"this software is based in part on the work of the independent jpeg group"),
    ("json", "the software shall be", r"the software shall be used for good not evil"),
    ("libtiff", "permission to use", r"permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee"),
    ("lppl", "this work may be", r"this work may be distributed and or modified under the conditions of the latex project public licen[sc]e"),
    ("mpl-1.1", "the contents of this", r"the contents of this file are subject to the mozilla public licen[sc]e version 1 1"),
    ("mpl-2.0", "this source code form", r"this source code form is subject to the terms of the mozilla public licen[sc]e (v|version )?2 0"),
    ("ncsa", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("openssl", "this product includes", r"this product includes software developed by the openssl project"),
    ("php-3.01", "this product includes", r"this product includes php software"),
    ("postgresql", "permission to use", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("psf-2.0", "psf hereby grants", r"psf hereby grants licensee a nonexclusive royalty free world ?wide licen[sc]e"),
    ("unlicense", "this is free and", r"this is free and unencumbered software released into the public domain"),
    ("upl-1.0", "subject to the condition", r"subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software"),
    ("vim", "there are no restrictions", r"there are no restrictions on distributing unmodified copies of vim"),
    ("x11", "except as contained", r"except as contained in this notice the name of the x consortium shall not be used"),
    ("zlib", "in no event will", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("proprietary", "unauthorized copying", r"unauthorized copying of this file via any medium is strictly prohibited"),
)

RESERVED = "proprietary"
NOTICE = 400  # characters between "all rights reserved" and a licence of the same notice, at most

# Signature kinds by falling trust: words that every match holds, what stands before the name, and how sure the kind is.
KINDS = (
    ("spdx ", r"spdx licen[sc]e identifier ", 1.0),
    ("under ", r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?(?:an? )?", 0.9),
    ("", r"", 0.7),
)


def _rules() -> Column:
    """All signature rules in order, as one constant array."""
    rules = [
        F.struct(
            F.lit(f" {keyword}").alias("keyword"),
            F.lit(f" {opening}").alias("opening"),
            F.lit(f"(?<= ){before}{name}(?= )").alias("pattern"),
            F.lit(label).alias("label"),
            F.lit(kind).alias("kind"),
        )
        for kind, (opening, before, _) in enumerate(KINDS)
        for label, keyword, name in (LICENSES if before else LICENSES + WORDINGS)
    ]
    return F.array(*rules)


def _needs_licence(pattern: str) -> bool:
    """Whether every match of ``pattern`` holds a word that starts with "licen": one that stands in no group."""
    outside = pattern
    while "(" in outside:
        outside = re.sub(r"\([^()]*\)", "", outside)
    return " licen" in outside


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _found(padded: Column, rule: Column) -> Column:
    """The rule's detections as (start, end, kind, label), by splitting the text at marked matches."""
    pieces = F.split(F.regexp_replace(padded, rule["pattern"], F.lit("\x01$0\x01")), "\x01")
    empty = F.array().cast("array<struct<start:int,behind:int,kind:int,label:string>>")

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.char_length(piece)
        one = F.struct(state["at"].alias("start"), (-end).alias("behind"), rule["kind"].alias("kind"), rule["label"].alias("label"))
        return F.struct(
            end.alias("at"),
            (~state["inside"]).alias("inside"),
            F.when(state["inside"], F.array_append(state["found"], one)).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("found"))
    return F.aggregate(pieces, start, step, lambda state: state["found"])


def _uncontained(detections: Column) -> Column:
    """Labels and the best kind of the detections that lie in none of at least their trust.

    In order of start, longest first, a detection is contained if an earlier one of its kind or a
    more trusted kind reaches as far. Reserved rights wait for the next licence: they only count if none
    is close before or behind them. Of those that wait, the first is the farthest from what follows."""
    reach = [f"reach_{k}" for k in range(len(KINDS))]
    start = F.struct(
        *[F.lit(-1).alias(r) for r in reach],
        F.array().cast("array<string>").alias("labels"),
        F.lit(len(KINDS)).alias("kind"),
        F.lit(-NOTICE - 1).alias("licence"),
        F.lit(None).cast("int").alias("waiting"),
        F.lit(False).alias("reserved"),
    )

    def step(state: Column, one: Column) -> Column:
        end = -one["behind"]
        contained = F.lit(False)
        for k, r in enumerate(reach):
            contained = contained | ((one["kind"] >= k) & (state[r] >= end))
        reserved = one["label"] == RESERVED
        waits = reserved & (one["start"] - state["licence"] > NOTICE)
        contained = contained | reserved
        return F.struct(
            *[F.when(one["kind"] == k, F.greatest(state[r], end)).otherwise(state[r]).alias(r) for k, r in enumerate(reach)],
            F.when(contained, state["labels"]).otherwise(F.array_union(state["labels"], F.array(one["label"]))).alias("labels"),
            F.when(contained, state["kind"]).otherwise(F.least(state["kind"], one["kind"])).alias("kind"),
            F.when(reserved, state["licence"]).otherwise(F.greatest(state["licence"], end)).alias("licence"),
            F.when(waits, F.coalesce(state["waiting"], end)).when(reserved, state["waiting"]).alias("waiting"),
            (state["reserved"] | (~reserved & F.coalesce(one["start"] - state["waiting"] > NOTICE, F.lit(False)))).alias("reserved"),
        )

    def finish(state: Column) -> Column:
        stands = state["reserved"] | state["waiting"].isNotNull()
        return F.struct(
            F.when(stands, F.array_append(state["labels"], F.lit(RESERVED))).otherwise(state["labels"]).alias("labels"),
            F.when(stands, F.least(state["kind"], F.lit(len(KINDS) - 1))).otherwise(state["kind"]).alias("kind"),
        )

    return F.aggregate(F.sort_array(detections), start, step, finish)


def scan_licenses(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with what their whole texts say about licences:

    ``n_words`` (runs of digits, letters A-Z and characters beyond ASCII), ``n_base`` (places of base
    phrases), ``first_word`` and ``last_word`` (the smallest and largest of these places, counted in
    words from 0, else NULL), ``base_labels`` and ``labels`` (distinct, sorted, joined by commas; ``labels``
    has those of the signature rules as well) and ``score`` (how sure the most trusted signature is; 0
    without any). NULL counts as an empty text. Columns of ``documents`` with these names are replaced.
    """
    lowered = F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER, LOWER)
    padded = F.concat(F.lit(" "), F.regexp_replace(lowered, r"[\x00-/:-`{-\x7F]+", " "), F.lit(" "))
    staged = documents.select(F.struct(*documents.columns).alias("_row"), padded.alias("_padded"))
    # The padding doubles a space where the text starts or ends with other characters than words.
    staged = staged.select("_row", F.concat(F.lit(" "), F.btrim("_padded"), F.lit(" ")).alias("_padded"))
    text = F.col("_padded")
    labelled = [(label, phrase) for phrase, label in BASE_PHRASES.items()]
    # Most names end in "licence", so one search for its first letters stands for all of their keywords.
    keywords = {" licen"} | {f" {keyword}" for _, keyword, name in LICENSES + WORDINGS if not _needs_licence(name)}
    any_keyword = F.lit(False)
    for keyword in sorted({k for k in keywords if not any(o != k and o in k for o in keywords)}):
        any_keyword = any_keyword | text.contains(keyword)
    staged = staged.select(
        "_row",
        F.when(text == "  ", 0).otherwise(_spaces(text) - 1).alias("_n_words"),
        F.when(any_keyword, text).alias("_padded"),
    )
    # What lies between the places of each base phrase. Every word follows one space, so spaces count words.
    between = {label: F.when(text.contains(f" {phrase} "), F.split(text, f" {phrase}(?= )")) for label, phrase in labelled}
    staged = staged.withColumns({f"_{label}": pieces for label, pieces in between.items()})
    count, first, last = [], [], []
    for label, phrase in labelled:
        pieces = F.col(f"_{label}")
        count.append(F.when(pieces.isNotNull(), F.size(pieces) - 1).otherwise(0))
        first.append(_spaces(F.get(pieces, F.lit(0))))
        last.append(F.col("_n_words") + 1 - _spaces(F.element_at(pieces, -1)) - len(phrase.split(" ")))
    candidates = F.filter(_rules(), lambda rule: text.contains(rule["opening"]) & text.contains(rule["keyword"]))
    detections = F.flatten(F.transform(candidates, lambda rule: _found(text, rule)))
    staged = staged.withColumns(
        {
            "_base": F.array_compact(F.array(*[F.when(F.col(f"_{label}").isNotNull(), F.lit(label)) for label, _ in labelled])),
            "_more": F.when(text.isNotNull(), _uncontained(detections)),
        }
    )
    sure = F.element_at(F.array(*[F.lit(s) for _, _, s in KINDS], F.lit(0.0)), F.col("_more")["kind"] + 1)
    more = F.coalesce(F.col("_more")["labels"], F.array().cast("array<string>"))
    out = {
        "n_words": F.col("_n_words").cast("long"),
        "n_base": reduce(Column.__add__, count).cast("long"),
        "first_word": F.least(*first).cast("long"),
        "last_word": F.greatest(*last).cast("long"),
        "base_labels": F.array_join(F.sort_array("_base"), ","),
        "labels": F.array_join(F.sort_array(F.array_union("_base", more)), ","),
        "score": F.coalesce(sure, F.lit(0.0)),
    }
    return staged.select(
        *[F.col("_row")[c].alias(c) for c in documents.columns if c not in out], *[c.alias(name) for name, c in out.items()]
    )
