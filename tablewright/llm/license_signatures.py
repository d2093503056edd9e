"""Licence detection signatures, ordered from highest to lowest confidence.

A signature is a regular expression over lower-cased words joined by single spaces, so ``GPL-3.0`` becomes ``gpl 3 0``.
In the rule tables, angle brackets mark the keyword that every match must contain; ``LIC`` expands to either
spelling of "licence" and ``VER`` to an optional "version". Labels are lower-case SPDX identifiers, or the licence
family name when the text does not specify a version.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: str
    pattern: str
    confidence: float


def parse_signatures(rule_table: str, confidence: float) -> tuple[Signature, ...]:
    """Parse a rule table with one label and pattern per line; see the module docstring for the syntax."""
    rules = (line.split(maxsplit=1) for line in rule_table.strip().splitlines())
    return tuple(
        Signature(
            label,
            re.search(r"<(\w+)>", pattern)[1],
            _expand_pattern(pattern),
            confidence,
        )
        for label, pattern in rules
    )


def _expand_pattern(pattern: str) -> str:
    without_markers = re.sub(r"<(\w+)>", r"\1", pattern)
    return without_markers.replace("LIC", "licen[sc]e").replace(
        "VER ", "(?:version |ver |v ?)?"
    )


# Phrases from licence texts and their standard headers.
_LICENSE_TEXT_RULES = """
mit               permission is <hereby> granted free of charge to any person obtaining a copy of this software
mit               the above copyright notice and this permission notice shall be included in all copies or <substantial>
x11               the name of the x <consortium> shall not be used in advertising
isc               copy modify and (?:or )?distribute this software for any purpose with or without <fee>
bsd-4-clause      all <advertising> materials mentioning features or use of this software must display
bsd-3-clause      be used to <endorse> or promote products derived from this software
bsd               <redistribution> and use in source and binary forms with or without modification
bsd               <redistributions> of source code must retain the above copyright notice
bsd               <redistributions> in binary form must reproduce the above copyright notice
apache-2.0        licensed to the <apache> software foundation (?:asf )?under one or more contributor LIC agreements
apache-2.0        terms and conditions for use <reproduction> and distribution
agpl-3.0          <copyleft> LIC for software and other kinds of works specifically designed to ensure cooperation
gpl-3.0           general public LIC is a free <copyleft> LIC for software and other kinds of works
agpl-3.0          gnu <affero> general public LIC as published by the free software foundation (?:either )?version 3
lgpl-3.0          gnu <lesser> general public LIC as published by the free software foundation (?:either )?version 3
lgpl-2.1          gnu <lesser> general public LIC as published by the free software foundation (?:either )?version 2 1
lgpl-2.0          <gnu> library general public LIC as published by the free software foundation (?:either )?version 2
gpl-3.0           <gnu> general public LIC as published by the free software foundation (?:either )?version 3
gpl-2.0           <gnu> general public LIC as published by the free software foundation (?:either )?version 2
gfdl              with no <invariant> sections (?:with )?no front cover texts
mpl-2.0           this source code form is subject to the terms of the <mozilla> public LIC(?: VER 2 0)?
mpl-2.0           if a copy of the <mpl> was not distributed with this file
epl               the accompanying program is provided under the terms of this <eclipse> public LIC
unlicense         this is free and <unencumbered> software released into the public domain
cc0-1.0           has <waived> all copyright and related or neighbou?ring rights
zlib              the origin of this software must not be <misrepresented>
zlib              altered source versions must be <plainly> marked as such
bsl-1.0           to any person or organization obtaining a copy of the software and <accompanying> documentation
postgresql        for any purpose without <fee> and without a written agreement is hereby granted
ofl-1.1           to any person obtaining a copy of the <font> software
beerware          you can buy me a <beer> in return
json              the software shall be used for good not <evil>
fsfap             are permitted in any medium without <royalty> provided the copyright notice
artistic          the copyright holder maintains some (?:semblance of )?<artistic> control
proprietary       <unauthorized> copying of this (?:file|software|document) via any medium is strictly prohibited
proprietary       no part of this (?:publication|book|work|document) may be <reproduced>
"""

# Names, identifiers and URLs that identify a specific licence version.
_VERSIONED_NAME_RULES = """
apache-2.0        <apache> (?:software )?LIC VER 2(?: 0)?
apache-2.0        <apache> org licenses license 2 0
apache-2.0        <apache> VER 2(?: 0)? LIC
apache-2.0        (?:identifier|LIC|under) <apache> 2 0
apache-1.1        <apache> (?:software )?LIC VER 1 1
agpl-3.0          (?:gnu )?<affero> general public LIC VER 3(?: 0)?
agpl-3.0          <agpl> VER 3(?: 0)?
agpl-3.0          <agplv3>
lgpl-3.0          (?:gnu )?<lesser> general public LIC VER 3(?: 0)?
lgpl-3.0          <lgpl> VER 3(?: 0)?
lgpl-3.0          <lgplv3>
lgpl-2.1          (?:gnu )?<lesser> general public LIC VER 2 1
lgpl-2.1          <lgpl> VER 2 1
lgpl-2.1          <lgplv2> 1
lgpl-2.0          <gnu> library general public LIC VER 2(?: 0)?
lgpl-2.0          <lgpl> VER 2 0
gpl-3.0           <gnu> general public LIC VER 3(?: 0)?
gpl-3.0           (?:gnu )?<gpl> VER 3(?: 0)?
gpl-3.0           <gplv3>
gpl-2.0           <gnu> general public LIC VER 2(?: 0)?
gpl-2.0           (?:gnu )?<gpl> VER 2(?: 0)?
gpl-2.0           <gplv2>
gpl-1.0           <gnu> general public LIC VER 1(?: 0)?
gfdl-1.3          <gnu> free documentation LIC VER 1 3
gfdl-1.3          <gfdl> VER 1 3
gfdl-1.2          <gnu> free documentation LIC VER 1 2
gfdl-1.2          <gfdl> VER 1 2
mpl-2.0           <mozilla> public LIC VER 2(?: 0)?
mpl-2.0           <mpl> VER 2 0
mpl-1.1           <mozilla> public LIC VER 1 1
mpl-1.1           <mpl> VER 1 1
epl-2.0           <eclipse> public LIC VER 2(?: 0)?
epl-2.0           <epl> VER 2 0
epl-1.0           <eclipse> public LIC VER 1(?: 0)?
epl-1.0           <epl> (?:VER 1 0|v10)
cddl-1.1          common development and <distribution> LIC (?:cddl )?VER 1 1
cddl-1.1          <cddl> VER 1 1
cddl-1.0          common development and <distribution> LIC (?:cddl )?VER 1 0
cddl-1.0          <cddl> VER 1 0
eupl-1.2          <european> union public LIC (?:eupl )?VER 1 2
eupl-1.2          <eupl> VER 1 2
eupl-1.1          <eupl> VER 1 1
bsd-2-clause      <bsd> (?:2|two) clause(?: simplified)?(?: LIC)?
bsd-2-clause      (?:(?:2|two) clause|simplified) <bsd>(?: LIC)?
bsd-2-clause      <freebsd> LIC
bsd-3-clause      <bsd> (?:3|three) clause(?: new or revised)?(?: LIC)?
bsd-3-clause      (?:3|three) clause <bsd>(?: LIC)?
bsd-3-clause      (?:new|revised|modified) <bsd> LIC
bsd-4-clause      <bsd> (?:4|four) clause(?: LIC)?
bsd-4-clause      (?:(?:4|four) clause|original) <bsd> LIC
0bsd              <0bsd>
0bsd              (?:0|zero) clause <bsd>(?: LIC)?
mit-0             <mit> no attribution(?: LIC)?
mit-0             (?:identifier|LIC) <mit> 0
mit               identifier <mit>
mit               <opensource> org licenses? mit
isc               identifier <isc>
artistic-2.0      <artistic> (?:LIC )?VER 2 0
artistic-1.0      <artistic> (?:LIC )?VER 1 0
bsl-1.0           <boost> software LIC(?: VER 1 0)?
bsl-1.0           <bsl> 1 0
busl-1.1          <business> source LIC(?: VER 1 1)?
busl-1.1          <busl> 1 1
sspl-1.0          <server> side public LIC(?: VER 1(?: 0)?)?
sspl-1.0          <sspl> VER 1(?: 0)?
elastic-2.0       <elastic> LIC VER 2(?: 0)?
afl-3.0           <academic> free LIC (?:afl )?VER 3 0
afl-2.1           <academic> free LIC (?:afl )?VER 2 1
osl-3.0           open <software> LIC (?:osl )?VER 3 0
osl-3.0           <osl> VER 3 0
ecl-2.0           <educational> community LIC VER 2 0
cpl-1.0           <common> public LIC VER 1 0
upl-1.0           universal <permissive> LIC(?: upl)?(?: VER 1 0)?
ofl-1.1           (?:sil )?open <font> LIC(?: VER 1 1)?
ofl-1.1           <ofl> VER 1 1
lppl-1.3c         <latex> project public LIC VER 1 3c?
lppl-1.3c         <lppl> VER 1 3c?
psf-2.0           <python> software foundation LIC(?: VER 2(?: 0)?)?
php-3.01          <php> LIC VER 3 01
zpl-2.1           <zope> public LIC (?:zpl )?VER 2 1
cecill-2.1        <cecill> (?:LIC )?VER 2 1
cecill-b          <cecill> b
cecill-c          <cecill> c
mulanpsl-2.0      <mulan> (?:psl|permissive software LIC) VER 2
blueoak-1.0.0     blue <oak> model LIC
apsl-2.0          <apple> public source LIC VER 2 0
odbl-1.0          open <database> LIC(?: odbl)?(?: VER 1 0)?
odbl-1.0          <odbl>
odc-by-1.0        open data <commons> attribution LIC
odc-by-1.0        <odc> by
pddl-1.0          public domain <dedication> and LIC
cdla-permissive   community data LIC agreement <permissive>
cdla-permissive   <cdla> permissive
cdla-sharing      <cdla> sharing
ogl-uk-3.0        open <government> LIC VER 3(?: 0)?
ogl-uk-2.0        open <government> LIC VER 2(?: 0)?
etalab-2.0        licence <ouverte>(?: open licence)? VER 2 0
dl-de-by-2.0      <datenlizenz> deutschland (?:– )?namensnennung
cc0-1.0           <cc0>(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0           creative <commons> zero
cc0-1.0           <creativecommons> org publicdomain zero
cc-pdm-1.0        <creativecommons> org publicdomain mark
cc-by-nc-nd       <cc> by nc nd
cc-by-nc-nd       <creativecommons> org licenses by nc nd
cc-by-nc-nd       (?:creative commons )?<attribution> non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa       <cc> by nc sa
cc-by-nc-sa       <creativecommons> org licenses by nc sa
cc-by-nc-sa       (?:creative commons )?<attribution> non ?commercial share ?alike
cc-by-nc          <cc> by nc
cc-by-nc          <creativecommons> org licenses by nc
cc-by-nc          (?:creative commons )?<attribution> non ?commercial
cc-by-nc          (?:creative commons )?<namensnennung> nicht ?kommerziell
cc-by-nc          (?:creative commons )?attribution pas d[ ’]utilisation <commerciale>
cc-by-nc          (?:creative commons )?<atribución> no ?comercial
cc-by-nd          <cc> by nd
cc-by-nd          <creativecommons> org licenses by nd
cc-by-nd          (?:creative commons )?<attribution> no ?deriv(?:s|atives|ative works)
cc-by-sa          <cc> by sa
cc-by-sa          <creativecommons> org licenses by sa
cc-by-sa          (?:creative commons )?<attribution> share ?alike
cc-by-sa          (?:creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
cc-by-sa          (?:creative commons )?attribution <partage> dans les mêmes conditions
cc-by-sa          (?:creative commons )?<atribución> compartir ?igual
cc-by             <creativecommons> org licenses by
cc-by             creative <commons> (?:attribution|namensnennung|atribución|reconocimiento)
"""

# Standard short names of the four most common licence families.
_COMMON_NAME_RULES = """
gpl               <gnu> general public license
apache            <apache> license
cc-by             <cc> by
mit               <mit> license
"""

_OTHER_NAME_RULES = """
agpl              (?:gnu )?<affero> (?:general public LIC|gpl)
agpl              <agpl>
lgpl              (?:gnu )?<lesser> (?:general public LIC|gpl)
lgpl              <gnu> library general public LIC
lgpl              <lgpl>
gpl               <gnu> (?:general public licence|public LIC|gpl)
gpl               under the <gpl>
gpl               licence publique générale <gnu>
gpl               licencia pública general (?:de )?<gnu>
gfdl              <gnu> free documentation LIC
gfdl              <gfdl>
apache            <apache> (?:licence|software LIC|lizenz)
mit               <mit> (?:licence|licensed|style LIC)
mit               (?:licence|licencia) <mit>
mit               <expat> LIC
x11               <x11> LIC
isc               <isc> LIC
bsd               <bsd> (?:style )?(?:LIC|licensed|lizenz)
mpl               <mozilla> public LIC
npl               <netscape> public LIC
epl               <eclipse> public LIC
edl               <eclipse> distribution LIC
cddl              common development and <distribution> LIC
eupl              <european> union public LIC
eupl              <eupl>
artistic          (?:perl|clarified) <artistic> LIC
artistic          under the same terms as <perl> itself
afl               <academic> free LIC
lppl              <latex> project public LIC
cecill            <cecill>
ms-pl             <microsoft> public LIC
ms-rl             microsoft <reciprocal> LIC
rpl               <reciprocal> public LIC
ipl               <ibm> public LIC
ncsa              <ncsa> open source LIC
zlib              <zlib> (?:libpng )?LIC
libpng            <libpng> LIC
openssl           <openssl> LIC
postgresql        <postgresql> LIC
sleepycat         <sleepycat> LIC
ruby              <ruby> LIC
vim               <vim> LIC
w3c               <w3c> (?:software|document) (?:notice and |and document )?LIC
unicode           <unicode> (?:inc )?LIC
unlicense         <unlicense>
wtfpl             <wtfpl>
beerware          <beerware>
hippocratic       <hippocratic> LIC
polyform          <polyform> (?:noncommercial|small business|shield|strict)
commons-clause    <commons> clause LIC condition
openrail          <openrail>
fal               free <art> LIC
fal               licence art <libre>
ogl               open <government> LIC
opl               open <publication> LIC
cc                creative <commons>
"""

# Statements that reserve or waive rights without naming a licence.
_NOTICE_RULES = """
proprietary       all rights <reserved>
proprietary       alle rechte <vorbehalten>
proprietary       tous <droits> r[éÉe]serv[éÉe]s
proprietary       todos los derechos <reservados>
proprietary       todos os direitos <reservados>
proprietary       tutti i diritti <riservati>
proprietary       alle rechten <voorbehouden>
proprietary       <proprietary> and confidential
proprietary       confidential and <proprietary>
proprietary       may not be(?: [a-z]+){0,6} <redistributed>
non-commercial    for (?:personal )?non <commercial> (?:use|purposes) only
non-commercial    not for <commercial> use
public-domain     (?:released|placed|dedicated) (?:in|into|to) the public <domain>
public-domain     this (?:work|file|text|image|code) is in the public <domain>
public-domain     ist <gemeinfrei>
"""

COMMON_NAME_SIGNATURES = parse_signatures(_COMMON_NAME_RULES, 0.7)
SIGNATURES = (
    *parse_signatures(_LICENSE_TEXT_RULES, 1.0),
    *parse_signatures(_VERSIONED_NAME_RULES, 0.9),
    *COMMON_NAME_SIGNATURES,
    *parse_signatures(_OTHER_NAME_RULES, 0.6),
    *parse_signatures(_NOTICE_RULES, 0.5),
)
