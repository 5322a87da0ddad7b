"""License statements in texts by ordered signature rules.

A rule is a regular expression for the wording of one license. It is tried only
on texts that contain its keywords. Where detections overlap, one that lies
within another of the same or a higher priority is dropped, so "MIT License"
inside a longer grant does not count twice. Runs on built-in SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmart.llm import spans

# Letters, digits and non-ASCII characters make words.
_WORD, _APART = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases whose places are always reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
_PHRASE_KEYWORDS = {"cc by": "cc+by", "general public license": "licen+public", "all rights reserved": "reserved+rights"}

# Label | keywords | wording, most specific rules first. A text must contain all
# keywords, the rarest of which stands first. A space stands for any
# run of spaces and punctuation, <v> for each listed version of the license,
# <under> for the words that put a work under one.
GRANTS = r"""
apache-2.0 | licen+apache | licensed under the apache license,? version 2
mit-text | permission | permission is hereby granted,? free of charge,? to any person obtaining a copy
bsd-text | redistribution | redistribution and use in source and binary forms,? with or without modification
isc-text | permission | permission to use,? copy,? modify,? and(?:/or)? distribute this software for any purpose
zlib-text | altered | altered source versions must be plainly marked
boost-text | licen+boost | distributed under the boost software license
gpl-text | licen+gnu | redistribute it and/or modify it under the terms of the gnu general public license
lgpl-text | licen+gnu | redistribute it and/or modify it under the terms of the gnu lesser general public license
agpl-text | licen+affero | redistribute it and/or modify it under the terms of the gnu affero general public license
mpl-text | licen+mozilla | subject to the terms of the mozilla public license
epl-text | licen+eclipse | made available under the terms of the eclipse public license
cddl-text | licen+development | subject to the terms of the common development and distribution license
unlicense | unencumbered | free and unencumbered software released into the public domain
wtfpl | licen+want | do what the fuck you want to public license
cc0-text | waived | waived all copyright and related
cc-text | commons+creative | licensed under (?:a|the) creative commons(?: [a-z]{1,30}){1,8}
ogl-text | licen+government | contains public sector information licensed under the open government licen[cs]e
gfdl-text | licen+gnu | under the terms of the gnu free documentation license
artistic-text | licen+artistic | under the terms of the artistic license
proprietary-text | proprietary | (?:confidential and proprietary|proprietary and confidential)
no-redistribution | reproduced | no part of this (?:publication|work|book|document) may be reproduced
unauthorized-copying | unauthori | unauthori[sz]ed copying of this file
"""
NAMES = r"""
apache-<v> | licen+apache | apache license,? (?:version |v)?<v> | 1.0 1.1 2.0
gpl-<v> | licen+public | gnu general public license,? (?:version |v)?<v> | 1 2 3 2.0 3.0
lgpl-<v> | licen+public | gnu (?:lesser|library) general public license,? (?:version |v)?<v> | 2 2.1 3 3.0
agpl-<v> | licen+affero | gnu affero general public license,? (?:version |v)?<v> | 1 3 3.0
gpl-<v> | gpl | gpl ?(?:v|version )?<v> | 1 2 3 2.0 3.0
lgpl-<v> | lgpl | lgpl ?(?:v|version )?<v> | 2 2.1 3 3.0
agpl-<v> | agpl | agpl ?(?:v|version )?<v> | 1 3 3.0
gfdl-<v> | licen+documentation | gnu free documentation license,? (?:version |v)?<v> | 1.1 1.2 1.3
mpl-<v> | licen+mozilla | mozilla public license,? (?:version |v)?<v> | 1.0 1.1 2.0
epl-<v> | licen+eclipse | eclipse public license,? (?:version |v)?<v> | 1.0 2.0
eupl-<v> | licen+european | european union public licen[cs]e,? (?:version |v)?<v> | 1.0 1.1 1.2
cddl-<v> | licen+development | common development and distribution license,? (?:version |v)?<v> | 1.0 1.1
cc-by-<v> | cc+by | cc by <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-sa-<v> | cc+by | cc by sa <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-<v> | cc+by | cc by nc <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-nd-<v> | cc+by | cc by nd <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa-<v> | cc+by | cc by nc sa <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd-<v> | cc+by | cc by nc nd <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-<v> | commons+creative | creative commons attribution <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-sa-<v> | commons+creative | creative commons attribution share ?alike <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-<v> | commons+creative | creative commons attribution non ?commercial <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-nd-<v> | commons+creative | creative commons attribution no ?deriv(?:ative)?s <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa-<v> | commons+creative | creative commons attribution non ?commercial share ?alike <v> | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd-<v> | commons+creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s <v> | 1.0 2.0 2.5 3.0 4.0
cc0-<v> | cc0 | cc0 <v> | 1.0
artistic-<v> | licen+artistic | artistic license,? (?:version |v)?<v> | 1.0 2.0
bsd-<v>-clause | clause+bsd | (?:bsd <v> clause|<v> clause bsd) | 0 2 3 4
bsl-<v> | licen+boost | boost software license,? (?:version |v)?<v> | 1.0
odbl-<v> | licen+database | open database license,? (?:version |v)?<v> | 1.0
ofl-<v> | licen+font | sil open font license,? (?:version |v)?<v> | 1.0 1.1
openrail | openrail | (?:creativeml )?openrail
mit | licen+mit | (?:the )?mit licen[cs]e
isc | licen+isc | isc licen[cs]e
zlib | licen+zlib | zlib licen[cs]e
postgresql | licen+postgresql | postgresql licen[cs]e
python | licen+python | python software foundation licen[cs]e
academic-free-<v> | licen+academic | academic free licen[cs]e,? (?:version |v)?<v> | 1.1 1.2 2.0 2.1 3.0
academic-free | licen+academic | academic free licen[cs]e
adaptive-public | licen+adaptive | adaptive public licen[cs]e
afl-<v> | afl | afl ?(?:v|version )?<v> | 1.1 1.2 2.0 2.1 3.0
aladdin | licen+aladdin | aladdin free public licen[cs]e
apple-public | licen+apple | apple public source licen[cs]e
apsl | apsl | apsl ?(?:v|version )?[0-9](?:\.[0-9])?
attribution-assurance | licen+assurance | attribution assurance licen[cs]e
beerware | beer | (?:the )?beer ?ware licen[cs]e
bittorrent | licen+bittorrent | bittorrent open source licen[cs]e
blue-oak | licen+oak | blue oak model licen[cs]e
bsd-patent | patent+bsd | bsd (?:2 clause )?plus patent licen[cs]e
bsd-simplified | licen+bsd | simplified bsd licen[cs]e
bsd-new | licen+bsd | (?:new|modified|revised) bsd licen[cs]e
bsd-original | licen+bsd | (?:original|old) bsd licen[cs]e
busl-<v> | licen+business | business source licen[cs]e,? (?:version |v)?<v> | 1.0 1.1
busl | licen+business | business source licen[cs]e
busl | busl | busl 1\.1
cal | licen+cryptographic | cryptographic autonomy licen[cs]e
caldera | licen+caldera | caldera licen[cs]e
catosl | licen+computer | computer associates trusted open source licen[cs]e
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
cecill | cecill | cecill
cern-ohl-p | licen+cern | cern open hardware licen[cs]e(?: version 2)? permissive
cern-ohl-s | licen+cern | cern open hardware licen[cs]e(?: version 2)? strongly reciprocal
cern-ohl-w | licen+cern | cern open hardware licen[cs]e(?: version 2)? weakly reciprocal
cern-ohl | licen+cern | cern open hardware licen[cs]e
clarified-artistic | licen+artistic | clarified artistic licen[cs]e
clear-bsd | clear+bsd | clear bsd licen[cs]e
cnri-python | licen+cnri | cnri (?:open source )?(?:gpl compatible )?(?:python )?licen[cs]e
commons-clause | clause+commons | commons clause licen[cs]e condition
condor | licen+condor | condor public licen[cs]e
confluent-community | licen+confluent | confluent community licen[cs]e
copyleft-next | copyleft | copyleft next
cpal | licen+attribution | common public attribution licen[cs]e
cpl | licen+common | common public licen[cs]e
cpol | licen+code | code project open licen[cs]e
crystal-stacker | licen+crystal | crystal stacker licen[cs]e
cua-opl | licen+cua | cua office public licen[cs]e
curl | licen+curl | curl licen[cs]e
cdla-permissive | licen+community | community data licen[cs]e agreement permissive
cdla-sharing | licen+community | community data licen[cs]e agreement sharing
databricks-open-model | licen+databricks | databricks open model licen[cs]e
deepseek | licen+deepseek | deepseek (?:model )?licen[cs]e
design-science | licen+design | design science licen[cs]e
dfsg | debian | debian free software guidelines
dl-de-by | datenlizenz | datenlizenz deutschland namensnennung
dl-de-zero | datenlizenz | datenlizenz deutschland zero
ecl | licen+educational | educational community licen[cs]e
efl | licen+eiffel | eiffel forum licen[cs]e
elastic-<v> | licen+elastic | elastic licen[cs]e,? (?:version |v)?<v> | 1.0 2.0
elastic | licen+elastic | elastic licen[cs]e
entessa | licen+entessa | entessa public licen[cs]e
erlang | licen+erlang | erlang public licen[cs]e
etalab | etalab | (?:licence ouverte etalab|etalab open licen[cs]e)
eu-datagrid | licen+datagrid | eu datagrid software licen[cs]e
eupl | licen+european | european union public licen[cs]e
fair | licen+fair | fair licen[cs]e
fair-source | licen+fair | fair source licen[cs]e
falcon | licen+falcon | falcon (?:llm|180b tii|2 11b tii|mamba 7b tii) licen[cs]e
frameworx | licen+frameworx | frameworx open licen[cs]e
free-art | licen+art | free art licen[cs]e
freetype | licen+freetype | freetype (?:project )?licen[cs]e
fsl | licen+functional | functional source licen[cs]e
gemma | gemma | gemma terms of use
gfdl | licen+documentation | (?:gnu )?free documentation licen[cs]e
gust-font | licen+gust | gust font licen[cs]e
hippocratic | licen+hippocratic | hippocratic licen[cs]e
historical-permission | notice+historical | historical permission notice and disclaimer
ibm-public | licen+ibm | ibm public licen[cs]e
icu | licen+icu | icu licen[cs]e
ijg | jpeg | independent jpeg group licen[cs]e
imagemagick | licen+imagemagick | imagemagick licen[cs]e
info-zip | licen+zip | info zip licen[cs]e
intel-open-source | licen+intel | intel open source licen[cs]e
ipa-font | licen+ipa | ipa font licen[cs]e
jabber | licen+jabber | jabber open source licen[cs]e
json | licen+json | json licen[cs]e
latex-project | licen+latex | latex project public licen[cs]e
lppl | lppl | lppl(?: ?(?:v|version )?1\.[0-3][a-c]?)?
libpng | licen+png | (?:png|libpng) (?:reference library )?licen[cs]e
libtiff | licen+libtiff | libtiff licen[cs]e
lucent | licen+lucent | lucent public licen[cs]e
llama-<v> | licen+llama | llama <v> community licen[cs]e | 2 3 3.1 3.2 3.3 4
miros | licen+miros | miros licen[cs]e
mit-0 | attribution+mit | mit no attribution
motosoto | licen+motosoto | motosoto open source licen[cs]e
ms-pl | licen+microsoft | microsoft public licen[cs]e
ms-rl | licen+microsoft | microsoft reciprocal licen[cs]e
ms-lpl | licen+microsoft | microsoft limited public licen[cs]e
mulan-psl | licen+mulan | mulan permissive software licen[cs]e
multics | licen+multics | multics licen[cs]e
nasa | licen+nasa | nasa open source agreement licen[cs]e
naumen | licen+naumen | naumen public licen[cs]e
ncsa | licen+ncsa | (?:university of illinois )?ncsa (?:open source )?licen[cs]e
nethack | licen+nethack | nethack general public licen[cs]e
netscape | licen+netscape | netscape public licen[cs]e
nokia | licen+nokia | nokia open source licen[cs]e
non-profit-osl | licen+profit | non profit open software licen[cs]e
odc-by | licen+commons | open data commons attribution licen[cs]e
odbl | licen+database | open database licen[cs]e
odbl | odbl | odbl
ofl | licen+font | (?:sil )?open font licen[cs]e
ogl-<v> | licen+government | open government licen[cs]e,? (?:version |v)?<v> | 1.0 2.0 3.0
ogl | licen+government | open government licen[cs]e
open-game | licen+game | open game licen[cs]e
openldap | licen+openldap | openldap public licen[cs]e
open-content | licen+content | open ?content licen[cs]e
open-publication | licen+publication | open publication licen[cs]e
openssl | licen+openssl | openssl licen[cs]e
osl-<v> | licen+software | open software licen[cs]e,? (?:version |v)?<v> | 1.0 1.1 2.0 2.1 3.0
osl | licen+software | open software licen[cs]e
parity | licen+parity | parity public licen[cs]e
pddl | licen+dedication | public domain dedication and licen[cs]e
php-<v> | licen+php | php licen[cs]e,? (?:version |v)?<v> | 3.0 3.01
php | licen+php | php licen[cs]e
polyform-nc | licen+polyform | polyform noncommercial licen[cs]e
polyform-sb | licen+polyform | polyform small business licen[cs]e
polyform-shield | licen+polyform | polyform shield licen[cs]e
polyform-strict | licen+polyform | polyform strict licen[cs]e
prosperity | licen+prosperity | prosperity public licen[cs]e
qpl | licen+public | q public licen[cs]e
qwen | licen+qwen | (?:tongyi )?qwen (?:research )?licen[cs]e
realnetworks | licen+realnetworks | realnetworks public source licen[cs]e
reciprocal-public | licen+reciprocal | reciprocal public licen[cs]e
redis-source | licen+redis | redis source available licen[cs]e
ricoh | licen+ricoh | ricoh source code public licen[cs]e
ruby | licen+ruby | ruby licen[cs]e
sgi-b | licen+sgi | sgi free software licen[cs]e
simple-public | licen+simple | simple public licen[cs]e
sleepycat | licen+sleepycat | sleepycat licen[cs]e
sspl-<v> | licen+server | server side public licen[cs]e,? (?:version |v)?<v> | 1
sspl | licen+server | server side public licen[cs]e
sspl | sspl | sspl(?: ?v?1)?
sun-public | licen+sun | sun public licen[cs]e
sun-industry | licen+sun | sun industry standards source licen[cs]e
sybase | licen+sybase | sybase open watcom public licen[cs]e
tcl | licen+tcl | tcl(?: tk)? licen[cs]e
timescale | licen+timescale | timescale licen[cs]e
ubuntu-font | licen+ubuntu | ubuntu font licen[cs]e
unicode | licen+unicode | unicode (?:data files and software )?licen[cs]e
unlicense | unlicense | the unlicense
upl | licen+permissive | universal permissive licen[cs]e
vim | licen+vim | vim licen[cs]e
vovida | licen+vovida | vovida software licen[cs]e
w3c | w3c | w3c software (?:notice and )?(?:and document )?licen[cs]e
wtfpl | wtfpl | wtfpl
wxwindows | licen+wxwindows | wxwindows library licen[cs]e
x11 | licen+x11 | x11 licen[cs]e
xfree86 | licen+xfree86 | xfree86 licen[cs]e
yahoo-public | licen+yahoo | yahoo public licen[cs]e
zend | licen+zend | zend (?:engine )?licen[cs]e
zope | licen+zope | zope public licen[cs]e
0bsd | 0bsd | 0bsd
"""
MENTIONS = """
apache | licen+apache | apache licen[cs]e
gpl | licen+public | (?:gnu )?general public licen[cs]e
lgpl | licen+lesser | (?:gnu )?lesser general public licen[cs]e
agpl | licen+affero | (?:gnu )?affero general public licen[cs]e
bsd | licen+bsd | bsd licen[cs]e
mpl | licen+mozilla | mozilla public licen[cs]e
epl | licen+eclipse | eclipse public licen[cs]e
creative-commons | commons+creative | creative commons
public-domain | domain+public | (?:in|into|to) the public domain
copyright | copyright | copyright (?:c )?(?:19|20)[0-9]{2}
copyright | © | © ?(?:19|20)[0-9]{2}
reserved | reserved | all rights reserved
spdx | spdx | spdx licen[cs]e identifier [a-z0-9.+-]{2,40}
gpl | gpl+under | <under> (?:gnu )?gpl
lgpl | lgpl+under | <under> (?:gnu )?lgpl
agpl | agpl+under | <under> (?:gnu )?agpl
gfdl | gfdl+under | <under> (?:gnu )?gfdl
mpl | mpl+under | <under> mpl
epl | epl+under | <under> epl
eupl | eupl+under | <under> eupl
cddl | cddl+under | <under> cddl
bsd | bsd+under | <under> bsd
mit | mit+under | <under> mit
apache | apache+under | <under> apache
isc | isc+under | <under> isc
ofl | ofl+under | <under> (?:sil )?ofl
bsl | bsl+under | <under> bsl
artistic | artistic+under | <under> artistic
cc0 | cc0+under | <under> cc0
gpl | licen+gpl | gpl licen[cs]ed?
lgpl | licen+lgpl | lgpl licen[cs]ed?
agpl | licen+agpl | agpl licen[cs]ed?
"""
# Any license by whatever name; says less than each rule above, so it hides none of them.
OTHERS = """
licensed | licen+under | <under>(?: [a-z0-9.-]{1,30}+){1,8}? licen[cs]e
"""
_UNDER = "(?:licen[cs]ed|released|distributed|published|available) under(?: the terms of)?(?: the| an?)?"


def _rules() -> list[tuple[str, int, str, str]]:
    """(label, priority, keywords, pattern) of every signature."""
    rules = []
    for priority, table in ((4, GRANTS), (3, NAMES), (2, MENTIONS), (1, OTHERS)):
        for line in table.strip().splitlines():
            label, keyword, wording, *versions = (x.strip() for x in line.split(" | "))
            for version in versions[0].split() if versions else [""]:
                words = wording.replace("<under>", _UNDER).replace("<v>", version.replace(".", r"\.")).replace(" ?", "§").replace(" ", _APART + "++").replace("§", _APART + "?")
                end = r"(?![0-9]|\.[0-9])" if version else f"(?!{_WORD})"
                rules.append((label.replace("<v>", version), priority, keyword, f"(?i)(?<!{_WORD})(?:{words}){end}"))
    return rules


def _rule(label: str, priority: int, keywords: str, pattern: str) -> Column:
    other = keywords.partition("+")[2]
    values = {"label": label, "priority": priority, "other": other, "pattern": pattern}
    return F.struct(*[F.lit(v).alias(k) for k, v in values.items()])


def _phrase(phrase: str, label: str) -> Column:
    words = (_APART + "++").join(phrase.split())
    return _rule(label, 0, _PHRASE_KEYWORDS[phrase], f"(?i)(?<!{_WORD}){words}(?!{_WORD})")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License statements in each ``text``.

    Returns the other columns of ``docs`` and ``n_words``; of the ``PHRASES``
    ``n_base`` (places), ``first_word`` and ``last_word`` (their smallest and
    largest start, words counted from 0; null without any) and ``base_labels``;
    ``labels`` (those of the surviving rules too) and ``score``, which is
    higher the more specific the best statement is and 0 without one.

    Labels are sorted and distinct. A null text counts as empty. Repeated rows
    each give their own row. Columns of these names are replaced.
    """
    given = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    others = [c for c in docs.columns if c not in ("text", *given)]
    text = F.coalesce("text", F.lit(""))
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*others, F.regexp_count(text, F.lit(_WORD + "++")).cast("bigint").alias("n_words")).alias("doc"), text.alias("text")
    )
    # Rules by their rarest keyword, so that each of these is looked for once in a text.
    rules: dict[str, list[Column]] = {}
    for keywords, rule in [*[(_PHRASE_KEYWORDS[p], _phrase(p, label)) for p, label in PHRASES.items()], *[(r[2], _rule(*r)) for r in _rules()]]:
        rules.setdefault(keywords.partition("+")[0], []).append(rule)
    groups = F.array(*[F.struct(F.lit(k).alias("rarest"), F.array(*some).alias("rules")) for k, some in rules.items()])
    having = lambda low: F.filter(groups, lambda g: F.contains(low, g["rarest"]))
    gated = lambda low: F.flatten(F.transform(having(low), lambda g: F.filter(g["rules"], lambda r: F.contains(low, r["other"]))))
    tried = numbered.select("row", "doc", "text", F.explode_outer(spans.bound(F.lower("text"), gated)).alias("rule"))
    # Phrases are placed by words, signatures by characters.
    size = lambda t: F.when(F.col("rule.priority") == 0, F.regexp_count(t, F.lit(_WORD + "++"))).otherwise(F.length(t))
    found = F.when(F.col("rule").isNotNull(), spans.matches(F.col("text"), F.col("rule.pattern"), lambda match, piece: [], size))
    rows = tried.select("row", "doc", "rule.label", "rule.priority", F.col("rule.pattern").alias("pattern"), F.explode_outer(found).alias("m"))
    rows = spans.placed(rows.select("row", "doc", "label", "priority", "pattern", "m.*"), "row", "pattern")
    base = F.col("priority") == 0
    # The furthest end among detections that start earlier, or at the same place and reach further.
    before = Window.partitionBy("row", base).orderBy("start", F.desc("end"), F.desc("priority"), "label").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("priority") >= p, F.col("end"))).over(before) for p in (1, 2, 3, 4)]
    covered = F.coalesce(F.get(F.array(*reach), F.col("priority") - 1) >= F.col("end"), F.lit(False))
    rows = rows.withColumn("counts", F.col("end").isNotNull() & (base | ~covered))
    start, label = F.when(base & F.col("counts"), F.col("start")), F.when(F.col("counts"), F.col("label"))
    sorted_set = lambda labels: F.array_sort(F.collect_set(labels))
    return (
        rows.groupBy("row")
        .agg(
            F.first("doc").alias("doc"), F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
            sorted_set(F.when(base, label)).alias("base_labels"), sorted_set(label).alias("labels"),
            F.coalesce(F.max(F.when(F.col("counts"), F.greatest(F.col("priority") - 1, F.lit(1)) / 3)), F.lit(0.0)).alias("score"),
        )
        .select("doc.*", *given[1:])
    )
