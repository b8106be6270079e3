"""Signatures of licences, most telling first.

A rule is `label | keyword | pattern`. Patterns are regular expressions over a text's
lower-case words with one space between them ("Apache-2.0" reads "apache 2 0") and match
whole words. The keyword is a word of every match: texts without it are not searched. A
section's number says how sure its rules are. Earlier rules have priority over later ones.
"""

SIGNATURES = r"""
# 1.00 sentences of the licence texts and of notices that grant a licence
mit | sublicense | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software
mit-0 | sublicense | rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
x11 | consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd | fee | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
ntp | fee | permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
bsd-4-clause | acknowledgement | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause | endorse | neither the name of (?:[^ ]+ ){1,12}nor the names of (?:its|his|her|their|the) (?:[^ ]+ ){0,4}may be used to endorse or promote products derived from this software
bsd-3-clause | endorse | the names? of (?:[^ ]+ ){1,12}may not be used to endorse or promote products derived from this software
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-source-code | redistributions | redistributions of source code must retain the above copyright notice
apache-2.0 | apache | licensed under the apache license version 2 0
apache-2.0 | compliance | you may not use this file except in compliance with the license you may obtain a copy of the license at
apache-2.0 | perpetual | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-1.1 | apache | this product includes software developed by the apache software foundation
gpl-3.0-or-later | gnu | under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-or-later | gnu | under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-only | gnu | under the terms of the gnu general public license (?:as published by the free software foundation )?version 3
gpl-2.0-only | gnu | under the terms of the gnu general public license (?:as published by the free software foundation )?version 2
lgpl-3.0-or-later | lesser | under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1-or-later | lesser | under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-2.0-or-later | library | under the terms of the gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version
agpl-3.0-or-later | affero | under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
agpl-3.0 | copyleft | the gnu affero general public license is a free copyleft license for software and other kinds of works
gfdl-1.3 | invariant | version 1 3 or any later version published by the free software foundation with no invariant sections
gfdl-1.2 | invariant | version 1 2 or any later version published by the free software foundation with no invariant sections
gfdl-1.1 | invariant | version 1 1 or any later version published by the free software foundation with no invariant sections
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0 | mozilla | the contents of this file are subject to the mozilla public license version 1 0
npl-1.1 | netscape | the contents of this file are subject to the netscape public license version 1 1
cddl-1.0 | distribution | the contents of this file are subject to the terms of the common development and distribution license
epl-2.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license (?:v )?2 0
epl-1.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
cpl-1.0 | accompanying | the accompanying program is provided under the terms of this common public license
bsl-1.0 | boost | distributed under the boost software license version 1 0
bsl-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | want | you just do what the fuck you want to
beerware | beer | you can buy me a beer in return
json | evil | the software shall be used for good not evil
python-2.0 | psf | psf hereby grants licensee a nonexclusive royalty free world wide license
postgresql | postgresql | postgresql database management system formerly known as postgres
artistic-2.0 | artistic | the artistic license 2 0 copyright c 2000 2006 the perl foundation
artistic-1.0 | artistic | the intent of this document is to state the conditions under which a package may be copied (?:[^ ]+ ){0,40}artistic control
ofl-1.1 | font | this font software is licensed under the sil open font license version 1 1
cc0-1.0 | waived | to the extent possible under law (?:[^ ]+ ){1,12}has waived all copyright and related or neighboring rights
cc-by-sa-4.0 | sharealike | licensed under (?:a|the) creative commons attribution sharealike 4 0
cc-by-sa-3.0 | sharealike | licensed under (?:a|the) creative commons attribution sharealike 3 0
cc-by-nc-sa-4.0 | noncommercial | licensed under (?:a|the) creative commons attribution noncommercial sharealike 4 0
cc-by-nc-nd-4.0 | noncommercial | licensed under (?:a|the) creative commons attribution noncommercial noderivatives 4 0
cc-by-nc-4.0 | noncommercial | licensed under (?:a|the) creative commons attribution noncommercial 4 0
cc-by-nd-4.0 | noderivatives | licensed under (?:a|the) creative commons attribution noderivatives 4 0
cc-by-4.0 | attribution | licensed under (?:a|the) creative commons attribution 4 0
cc-by-3.0 | attribution | licensed under (?:a|the) creative commons attribution 3 0
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
ssleay | eric | this product includes cryptographic software written by eric young
vim | vim | there are no restrictions on distributing unmodified copies of vim
curl | fee | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that
ms-pl | trademark | no trademark license this license does not grant you rights to use any contributors name logo or trademarks
busl-1.1 | production | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
sspl-1.0 | service | if you make the functionality of the program or a modified version available to third parties as a service
elastic-2.0 | managed | you may not provide the software to third parties as a hosted or managed service
proprietary | confidential | this (?:software|document|file|material) (?:is|contains) (?:the )?(?:proprietary and )?confidential(?: and proprietary)?(?: information)?
proprietary | prohibited | unauthorized (?:copying|reproduction|use|distribution) (?:[^ ]+ ){0,12}is (?:strictly )?prohibited
proprietary | permission | no part of this (?:publication|document|book|work|website|site|article) may be reproduced (?:[^ ]+ ){0,30}without (?:the )?(?:prior |express |written )*permission

# 0.95 identifiers behind a licence tag, and addresses of licence texts
apache-2.0 | apache | (?:spdx )?license identifier apache 2 0
mit | mit | (?:spdx )?license identifier mit
bsd-2-clause | bsd | (?:spdx )?license identifier bsd 2 clause
bsd-3-clause | bsd | (?:spdx )?license identifier bsd 3 clause
isc | isc | (?:spdx )?license identifier isc
gpl-2.0-or-later | gpl | (?:spdx )?license identifier gpl 2 0 or later
gpl-3.0-or-later | gpl | (?:spdx )?license identifier gpl 3 0 or later
gpl-2.0-only | gpl | (?:spdx )?license identifier gpl 2 0(?: only)?
gpl-3.0-only | gpl | (?:spdx )?license identifier gpl 3 0(?: only)?
lgpl-2.1-or-later | lgpl | (?:spdx )?license identifier lgpl 2 1 or later
lgpl-2.1-only | lgpl | (?:spdx )?license identifier lgpl 2 1(?: only)?
lgpl-3.0-or-later | lgpl | (?:spdx )?license identifier lgpl 3 0 or later
lgpl-3.0-only | lgpl | (?:spdx )?license identifier lgpl 3 0(?: only)?
agpl-3.0-or-later | agpl | (?:spdx )?license identifier agpl 3 0 or later
agpl-3.0-only | agpl | (?:spdx )?license identifier agpl 3 0(?: only)?
mpl-2.0 | mpl | (?:spdx )?license identifier mpl 2 0
cc0-1.0 | cc0 | (?:spdx )?license identifier cc0 1 0
unlicense | unlicense | (?:spdx )?license identifier unlicense
apache-2.0 | apache | (?:www )?apache org licenses license 2 0
gpl-3.0 | gnu | (?:www )?gnu org licenses gpl 3 0
gpl-2.0 | gnu | (?:www )?gnu org licenses (?:old licenses )?gpl 2 0
lgpl-3.0 | gnu | (?:www )?gnu org licenses lgpl 3 0
lgpl-2.1 | gnu | (?:www )?gnu org licenses (?:old licenses )?lgpl 2 1
agpl-3.0 | gnu | (?:www )?gnu org licenses agpl 3 0
gfdl-1.3 | gnu | (?:www )?gnu org licenses fdl 1 3
mpl-2.0 | mozilla | (?:www )?mozilla org mpl 2 0
mpl-1.1 | mozilla | (?:www )?mozilla org mpl mpl 1 1
mit | opensource | (?:www )?opensource org licenses? mit(?: license(?: php)?)?
bsd-3-clause | opensource | (?:www )?opensource org licenses? bsd 3 clause
bsd-2-clause | opensource | (?:www )?opensource org licenses? bsd 2 clause
bsd | opensource | (?:www )?opensource org licenses bsd license(?: php)?
isc | opensource | (?:www )?opensource org licenses? isc
bsl-1.0 | boost | (?:www )?boost org license 1 0(?: txt)?
epl-2.0 | eclipse | (?:www )?eclipse org legal epl (?:v20|2 0)
epl-1.0 | eclipse | (?:www )?eclipse org legal epl v10
unlicense | unlicense | (?:www )?unlicense org
wtfpl | wtfpl | (?:www )?wtfpl net
ofl-1.1 | scripts | scripts sil org ofl
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
cc-pdm-1.0 | creativecommons | creativecommons org publicdomain mark 1 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | creativecommons | creativecommons org licenses by nc nd 3 0
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | creativecommons | creativecommons org licenses by nc sa 3 0
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc-3.0 | creativecommons | creativecommons org licenses by nc 3 0
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nd-3.0 | creativecommons | creativecommons org licenses by nd 3 0
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
odbl-1.0 | opendatacommons | (?:www )?opendatacommons org licenses odbl(?: 1 0)?
odc-by-1.0 | opendatacommons | (?:www )?opendatacommons org licenses by(?: 1 0)?
pddl-1.0 | opendatacommons | (?:www )?opendatacommons org licenses pddl(?: 1 0)?
etalab-2.0 | etalab | (?:www )?etalab gouv fr licence ouverte
ogl-uk-3.0 | nationalarchives | nationalarchives gov uk doc open government licence version 3

# 0.90 names with a version
gpl-3.0-or-later | gpl | (?:gnu )?gpl ?(?:version |v )?(?:3|3 0|v3|v3 0) or (?:any )?later
gpl-2.0-or-later | gpl | (?:gnu )?gpl ?(?:version |v )?(?:2|2 0|v2|v2 0) or (?:any )?later
gpl-3.0 | gnu | gnu general public licen[sc]e (?:version |v )?(?:3 0|3|v3 0|v3)
gpl-2.0 | gnu | gnu general public licen[sc]e (?:version |v )?(?:2 0|2|v2 0|v2)
gpl-3.0 | gpl | gpl (?:version |v )?(?:3 0|3|v3 0|v3)
gpl-2.0 | gpl | gpl (?:version |v )?(?:2 0|2|v2 0|v2)
gpl-3.0 | gplv3 | (?:gnu )?gplv3
gpl-2.0 | gplv2 | (?:gnu )?gplv2
lgpl-3.0 | lesser | gnu lesser general public licen[sc]e (?:version |v )?(?:3 0|3|v3 0|v3)
lgpl-2.1 | lesser | gnu lesser general public licen[sc]e (?:version |v )?(?:2 1|v2 1)
lgpl-2.0 | library | gnu library general public licen[sc]e (?:version |v )?(?:2 0|2|v2 0|v2)
lgpl-3.0 | lgpl | lgpl (?:version |v )?(?:3 0|3|v3 0|v3)
lgpl-2.1 | lgpl | lgpl (?:version |v )?(?:2 1|v2 1)
lgpl-3.0 | lgplv3 | (?:gnu )?lgplv3
agpl-3.0 | affero | (?:gnu )?affero general public licen[sc]e (?:version |v )?(?:3 0|3|v3 0|v3)
agpl-3.0 | agpl | agpl (?:version |v )?(?:3 0|3|v3 0|v3)
agpl-3.0 | agplv3 | (?:gnu )?agplv3
gfdl-1.3 | documentation | gnu free documentation licen[sc]e (?:version |v )?1 3
gfdl-1.2 | documentation | gnu free documentation licen[sc]e (?:version |v )?1 2
apache-2.0 | apache | apache (?:software )?(?:public )?(?:licen[sc]e )?(?:version |v )?(?:2 0|v2 0|v2)
apache-2.0 | apache | apache licen[sc]e (?:version )?2
apache-1.1 | apache | apache (?:software )?licen[sc]e (?:version |v )?1 1
apache-1.0 | apache | apache (?:software )?licen[sc]e (?:version |v )?1 0
bsd-4-clause | bsd | (?:4|four) clause bsd(?: licen[sc]e)?|bsd (?:4|four) clause(?: licen[sc]e)?|original bsd licen[sc]e
bsd-3-clause | bsd | (?:3|three) clause bsd(?: licen[sc]e)?|bsd (?:3|three) clause(?: licen[sc]e)?|(?:new|modified|revised) bsd licen[sc]e
bsd-2-clause | bsd | (?:2|two) clause bsd(?: licen[sc]e)?|bsd (?:2|two) clause(?: licen[sc]e)?|(?:simplified|free) bsd licen[sc]e
0bsd | bsd | (?:0|zero) clause bsd(?: licen[sc]e)?|bsd (?:0|zero) clause(?: licen[sc]e)?
mpl-2.0 | mozilla | mozilla public licen[sc]e (?:version |v )?(?:2 0|v2 0|v2)
mpl-1.1 | mozilla | mozilla public licen[sc]e (?:version |v )?1 1
mpl-2.0 | mpl | mpl (?:version |v )?(?:2 0|v2 0|v2)
epl-2.0 | eclipse | eclipse public licen[sc]e (?:version |v )?(?:2 0|v2 0|v2)
epl-1.0 | eclipse | eclipse public licen[sc]e (?:version |v )?(?:1 0|v1 0|v1)
eupl-1.2 | eupl | eupl (?:version |v )?(?:1 2|v1 2)
eupl-1.1 | eupl | eupl (?:version |v )?(?:1 1|v1 1)
osl-3.0 | open | open software licen[sc]e (?:version |v )?(?:3 0|v3 0)
afl-3.0 | academic | academic free licen[sc]e (?:version |v )?(?:3 0|v3 0)
artistic-2.0 | artistic | artistic licen[sc]e (?:version |v )?2 0
cecill-2.1 | cecill | cecill (?:version |v )?(?:2 1|v2 1)
ofl-1.1 | font | (?:sil )?open font licen[sc]e (?:version |v )?1 1
lppl-1.3c | latex | latex project public licen[sc]e (?:version |v )?1 3c?
qpl-1.0 | q | q public licen[sc]e (?:version |v )?1 0
zpl-2.1 | zope | zope public licen[sc]e (?:version |v )?2 1
ecl-2.0 | educational | educational community licen[sc]e (?:version |v )?2 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-2.0 | cc | cc by 2 0
cc0-1.0 | cc0 | cc0 1 0
ogl-uk-3.0 | government | open government licen[sc]e (?:version |v )?(?:3 0|v3 0)
odbl-1.0 | database | open (?:data commons )?open database licen[sc]e

# 0.80 names without a version
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc | cc | cc by nc
cc-by-nd | cc | cc by nd
cc-by-sa | cc | cc by sa
cc-by-nc-sa | creative | creative commons attribution (?:noncommercial|non commercial) (?:sharealike|share alike)
cc-by-nc-nd | creative | creative commons attribution (?:noncommercial|non commercial) (?:noderivatives|noderivs|no derivatives|no derivs)
cc-by-nc | creative | creative commons attribution (?:noncommercial|non commercial)
cc-by-nd | creative | creative commons attribution (?:noderivatives|noderivs|no derivatives|no derivs)
cc-by-sa | creative | creative commons attribution (?:sharealike|share alike)
cc-by | creative | creative commons attribution
cc0 | creative | creative commons zero
cc0 | cc0 | cc0
creative-commons | creative | creative commons(?: licen[sc]e)?
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
lgpl | library | gnu library general public licen[sc]e
agpl | affero | (?:gnu )?affero general public licen[sc]e
gfdl | documentation | (?:gnu )?free documentation licen[sc]e
lgpl | lgpl | (?:gnu )?lgpl
agpl | agpl | (?:gnu )?agpl
gpl | gpl | (?:gnu )?gpl
gpl | gnu | gnu (?:general )?public licen[sc]e
apache | apache | apache (?:software |public )?licen[sc]e
mit | mit | (?:the )?mit licen[sc]ed?|licensed under (?:the )?mit|mit style licen[sc]e
x11 | x11 | x11 licen[sc]e
isc | isc | isc licen[sc]e
bsd | bsd | bsd (?:style )?licen[sc]ed?|licensed under (?:the )?bsd
zlib | zlib | zlib(?: libpng)? licen[sc]e
mpl | mozilla | mozilla public licen[sc]e
epl | eclipse | eclipse public licen[sc]e
cpl | common | common public licen[sc]e
cddl | common | common development and distribution licen[sc]e
ipl | ibm | ibm public licen[sc]e
eupl | union | european union public licen[sc]e
eupl | eupl | eupl
bsl-1.0 | boost | boost software licen[sc]e
busl | business | business source licen[sc]e
sspl | server | server side public licen[sc]e
elastic | elastic | elastic licen[sc]e
artistic | artistic | artistic licen[sc]e
perl | perl | (?:under )?the same terms as perl(?: itself)?
python | python | python software foundation licen[sc]e|python licen[sc]e
php | php | php licen[sc]e
ruby | ruby | ruby licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
openssl | openssl | openssl licen[sc]e
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
beerware | beerware | beerware(?: licen[sc]e)?
cecill | cecill | cecill
ofl | font | (?:sil )?open font licen[sc]e
lppl | latex | latex project public licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
odbl | database | open database licen[sc]e
odc-by | commons | open data commons attribution licen[sc]e
ogl | government | open government licen[sc]e
etalab | ouverte | licence ouverte
mulan | mulan | mulan (?:permissive software|psl|public) ?(?:licen[sc]e)?
openrail | rail | (?:creativeml |bigscience |bigcode )?(?:open ?)?rail(?: m)? licen[sc]e
llama | llama | llama (?:[0-9]+ )*community licen[sc]e(?: agreement)?

# 0.60 statements about rights that name no licence
public-domain | domain | (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
copyleft | copyleft | copyleft
proprietary | reserved | all rights (?:are )?strictly reserved
no-derivatives | derivative | no derivative works (?:are )?(?:allowed|permitted)
non-commercial | noncommercial | (?:for )?noncommercial use only
non-commercial | commercial | (?:for )?non commercial use only
non-commercial | commercial | not (?:be used )?for commercial (?:use|purposes)
personal-use | personal | for (?:your )?personal (?:and )?(?:non commercial )?use only
educational-use | educational | for educational (?:use|purposes) only
terms-of-use | terms | subject to (?:the|our) terms (?:and conditions|of use|of service)
royalty-free | royalty | royalty free licen[sc]e
evaluation-use | evaluation | for evaluation (?:use|purposes) only
redistribution-forbidden | redistribute | (?:do not|you may not|may not) redistribute
reprint-permission | reprinted | reprinted (?:with|by) (?:the )?(?:kind )?permission
"""
