"""Signatures of licences and rights statements, in order of priority.

A line has a label, a keyword and a regular expression over lower-case words with one space
between them; punctuation is gone, so "version 2.0" reads "version 2 0". The keyword is a word
that every match contains, in any of the forms given with a slash: texts without it are never
searched. ``LEVELS`` come from the surest to the weakest, and lines of a level in the order in
which they win when they match the same words.
"""

from __future__ import annotations

#: Passages of the licences and their standard notices.
NOTICES = r"""
agpl-3.0-or-later | affero | gnu affero general public license as published by the free software foundation either version 3 of the license or (?:at your option )?any later version
agpl-3.0-only | affero | gnu affero general public license as published by the free software foundation version 3
lgpl-3.0-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 3 of the license or (?:at your option )?any later version
lgpl-2.1-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or (?:at your option )?any later version
lgpl-2.0-or-later | library | gnu library general public license as published by the free software foundation either version 2 of the license or (?:at your option )?any later version
gpl-3.0-or-later | gnu | gnu general public license as published by the free software foundation either version 3 of the license or (?:at your option )?any later version
gpl-2.0-or-later | gnu | gnu general public license as published by the free software foundation either version 2 of the license or (?:at your option )?any later version
gpl-1.0-or-later | gnu | gnu general public license as published by the free software foundation either version 1 or (?:at your option )?any later version
gpl-3.0-only | gnu | gnu general public license as published by the free software foundation version 3
gpl-2.0-only | gnu | gnu general public license version 2 as published by the free software foundation
gfdl-1.3-or-later | documentation | gnu free documentation license version 1 3 or any later version published by the free software foundation
gfdl-1.2-or-later | documentation | gnu free documentation license version 1 2 or any later version published by the free software foundation
gfdl-1.1-or-later | documentation | gnu free documentation license version 1 1 or any later version published by the free software foundation
apache-2.0 | apache | licensed under the apache license version 2 0(?: the license)? you may not use this (?:file|work) except in compliance with the license
apache-1.1 | apache | this product includes software developed by the apache software foundation
mit | merge | (?:permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software )?to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software
mit-0 | obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software to deal in the software without restriction and without conditions
x11 | consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
hpnd | fee | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledg(?:e)?ment
bsd-3-clause | endorse | neither the names? of (?:\S+ ){1,12}may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause | redistributions | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met 1 redistributions of source code must retain
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
bsl-1.0 | executable | machine executable object code generated by a source language processor
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0
mpl-1.1 | mozilla | subject to the mozilla public license version 1 1
mpl-1.0 | mozilla | subject to the mozilla public license version 1 0
cddl-1.0 | cddl | subject to the terms of the common development and distribution license (?:\S+ ){0,6}cddl
epl-2.0 | eclipse | made available under the terms of the eclipse public license 2 0
epl-1.0 | eclipse | made available under the terms of the eclipse public license v(?:ersion)? ?1 0
eupl-1.2 | eupl | licensed under the eupl version 1 2
eupl-1.1 | eupl | licensed under the eupl version 1 1
ms-pl | patent | if you bring a patent claim against any contributor over patents that you claim are infringed by the software your patent license from such contributor
artistic-2.0 | package | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed .{0,200}the copyright holder of a given free software package
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to public license
cc0-1.0 | dedicated | (?:has|have) dedicated the work to the public domain by waiving all (?:of his or her |of their )?rights to the work worldwide under copyright law
ofl-1.1 | font | this font software is licensed under the sil open font license version 1 1
python-2.0 | python | psf is making python available to licensee on an as is basis
postgresql | university | in no event shall the university of california be liable to any party for direct indirect special incidental or consequential damages including lost profits
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
curl | dealings | the name of a copyright holder shall not be used in advertising or otherwise to promote the sale use or other dealings in this software
ncsa | acknowledgements | neither the names of (?:\S+ ){1,12}nor the names of its contributors may be used (?:\S+ ){1,12}acknowledgements
commons-clause | sell | the grant of rights under the license will not include and the license does not grant to you the right to sell the software
no-derivatives | derivative | no derivative works may be (?:made|distributed|created) without
proprietary | confidential | (?:this (?:document|file|software) (?:is|contains) )?(?:proprietary and confidential|confidential and proprietary)
proprietary | unauthori[sz]ed | unauthori[sz]ed (?:copying|reproduction|use|distribution)(?: or distribution)? of this (?:file|document|work|software|publication)(?: \S+){0,6} is (?:strictly )?prohibited
proprietary | reproduced | no part of this (?:publication|book|work|document) may be reproduced(?: distributed| stored in a retrieval system)?(?: or transmitted)?
"""

#: Names with a version.
VERSIONS = r"""
cc-by-nc-sa-4.0 | nc | (?:cc|creative commons) by nc sa 4 0
cc-by-nc-sa-3.0 | nc | (?:cc|creative commons) by nc sa 3 0
cc-by-nc-sa-2.5 | nc | (?:cc|creative commons) by nc sa 2 5
cc-by-nc-sa-2.0 | nc | (?:cc|creative commons) by nc sa 2 0
cc-by-nc-nd-4.0 | nc | (?:cc|creative commons) by nc nd 4 0
cc-by-nc-nd-3.0 | nc | (?:cc|creative commons) by nc nd 3 0
cc-by-nc-nd-2.5 | nc | (?:cc|creative commons) by nc nd 2 5
cc-by-nc-nd-2.0 | nc | (?:cc|creative commons) by nc nd 2 0
cc-by-nc-4.0 | nc | (?:cc|creative commons) by nc 4 0
cc-by-nc-3.0 | nc | (?:cc|creative commons) by nc 3 0
cc-by-nc-2.5 | nc | (?:cc|creative commons) by nc 2 5
cc-by-nc-2.0 | nc | (?:cc|creative commons) by nc 2 0
cc-by-sa-4.0 | by | (?:cc|creative commons) by sa 4 0
cc-by-sa-3.0 | by | (?:cc|creative commons) by sa 3 0
cc-by-sa-2.5 | by | (?:cc|creative commons) by sa 2 5
cc-by-sa-2.0 | by | (?:cc|creative commons) by sa 2 0
cc-by-nd-4.0 | by | (?:cc|creative commons) by nd 4 0
cc-by-nd-3.0 | by | (?:cc|creative commons) by nd 3 0
cc-by-nd-2.0 | by | (?:cc|creative commons) by nd 2 0
cc-by-4.0 | by | (?:cc|creative commons) by 4 0
cc-by-3.0 | by | (?:cc|creative commons) by 3 0
cc-by-2.5 | by | (?:cc|creative commons) by 2 5
cc-by-2.0 | by | (?:cc|creative commons) by 2 0
cc-by-nc-sa-4.0 | noncommercial/commercial | creative commons attribution non ?commercial share ?alike 4 0
cc-by-nc-sa-3.0 | noncommercial/commercial | creative commons attribution non ?commercial share ?alike 3 0
cc-by-nc-nd-4.0 | noncommercial/commercial | creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0
cc-by-nc-nd-3.0 | noncommercial/commercial | creative commons attribution non ?commercial no ?deriv(?:ative)?s 3 0
cc-by-nc-4.0 | noncommercial/commercial | creative commons attribution non ?commercial 4 0
cc-by-nc-3.0 | noncommercial/commercial | creative commons attribution non ?commercial 3 0
cc-by-sa-4.0 | attribution | creative commons attribution share ?alike 4 0
cc-by-sa-3.0 | attribution | creative commons attribution share ?alike 3 0
cc-by-nd-4.0 | attribution | creative commons attribution no ?deriv(?:ative)?s 4 0
cc-by-nd-3.0 | attribution | creative commons attribution no ?deriv(?:ative)?s 3 0
cc-by-4.0 | attribution | creative commons attribution(?: license)? 4 0
cc-by-3.0 | attribution | creative commons attribution(?: license)? 3 0
cc-by-2.0 | attribution | creative commons attribution(?: license)? 2 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | creativecommons | creativecommons org licenses by nc sa 3 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | creativecommons | creativecommons org licenses by nc nd 3 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc-3.0 | creativecommons | creativecommons org licenses by nc 3 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-2.0 | creativecommons | creativecommons org licenses by 2 0
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
cc-pdm-1.0 | creativecommons | creativecommons org publicdomain mark 1 0
cc0-1.0 | cc0 | cc0(?: v?1 0)?(?: universal)?
cc0-1.0 | zero | creative commons zero(?: v?1 0)?
agpl-3.0-or-later | affero | (?:gnu )?affero general public license v(?:ersion)? ?3(?: 0)? or (?:any )?later
agpl-3.0 | affero | (?:gnu )?affero general public license(?: agpl)? v(?:ersion)? ?3(?: 0)?
agpl-3.0 | agplv3 | agplv3
agpl-3.0 | agpl | agpl (?:v(?:ersion)? ?)?3(?: 0)?
lgpl-3.0-or-later | lesser | (?:gnu )?lesser general public license v(?:ersion)? ?3(?: 0)? or (?:any )?later
lgpl-2.1-or-later | lesser | (?:gnu )?lesser general public license v(?:ersion)? ?2 1 or (?:any )?later
lgpl-3.0 | lesser | (?:gnu )?lesser general public license(?: lgpl)? v(?:ersion)? ?3(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: lgpl)? v(?:ersion)? ?2 1
lgpl-2.0 | library | (?:gnu )?library general public license(?: lgpl)? v(?:ersion)? ?2(?: 0)?
lgpl-3.0 | lgplv3 | lgplv3
lgpl-2.1 | lgplv2 | lgplv2 1
lgpl-3.0 | lgpl | lgpl (?:v(?:ersion)? ?)?3(?: 0)?
lgpl-2.1 | lgpl | lgpl (?:v(?:ersion)? ?)?2 1
gpl-3.0-or-later | license/licence | (?:gnu )?general public licen[cs]e v(?:ersion)? ?3(?: 0)? or (?:any )?later
gpl-2.0-or-later | license/licence | (?:gnu )?general public licen[cs]e v(?:ersion)? ?2(?: 0)? or (?:any )?later
gpl-3.0 | license/licence | (?:gnu )?general public licen[cs]e(?: gpl)? v(?:ersion)? ?3(?: 0)?
gpl-2.0 | license/licence | (?:gnu )?general public licen[cs]e(?: gpl)? v(?:ersion)? ?2(?: 0)?
gpl-1.0 | license/licence | (?:gnu )?general public licen[cs]e(?: gpl)? v(?:ersion)? ?1(?: 0)?
gpl-3.0 | gplv3 | (?:gnu )?gplv3
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-3.0 | gpl | (?:gnu )?gpl (?:v(?:ersion)? ?)?3(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl (?:v(?:ersion)? ?)?2(?: 0)?
gfdl-1.3 | documentation | gnu free documentation license v(?:ersion)? ?1 3
gfdl-1.2 | documentation | gnu free documentation license v(?:ersion)? ?1 2
gfdl-1.1 | documentation | gnu free documentation license v(?:ersion)? ?1 1
apache-2.0 | apache | apache(?: software)? licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?
apache-2.0 | apache | apache org licenses license 2 0
apache-2.0 | apache | apache 2 0(?: licen[cs]ed?)?
apache-1.1 | apache | apache(?: software)? licen[cs]e(?: v(?:ersion)?)? ?1 1
apache-1.0 | apache | apache(?: software)? licen[cs]e(?: v(?:ersion)?)? ?1 0
mpl-2.0 | mozilla | mozilla public licen[cs]e(?: mpl)?(?: v(?:ersion)?)? ?2 0
mpl-1.1 | mozilla | mozilla public licen[cs]e(?: mpl)?(?: v(?:ersion)?)? ?1 1
mpl-1.0 | mozilla | mozilla public licen[cs]e(?: mpl)?(?: v(?:ersion)?)? ?1 0
mpl-2.0 | mpl | mpl (?:v(?:ersion)? ?)?2 0
epl-2.0 | eclipse | eclipse public licen[cs]e(?: v(?:ersion)?)? ?2 0
epl-1.0 | eclipse | eclipse public licen[cs]e(?: v(?:ersion)?)? ?1 0
cddl-1.1 | distribution | common development and distribution license(?: v(?:ersion)?)? ?1 1
cddl-1.0 | distribution | common development and distribution license(?: v(?:ersion)?)? ?1 0
cpl-1.0 | common | common public license(?: v(?:ersion)?)? ?1 0
eupl-1.2 | european | european union public licen[cs]e(?: v(?:ersion)?)? ?1 2
eupl-1.1 | european | european union public licen[cs]e(?: v(?:ersion)?)? ?1 1
osl-3.0 | open | open software license(?: v(?:ersion)?)? ?3 0
afl-3.0 | academic | academic free license(?: v(?:ersion)?)? ?3 0
ofl-1.1 | font | (?:sil )?open font licen[cs]e(?: v(?:ersion)?)? ?1 1
artistic-2.0 | artistic | artistic license(?: v(?:ersion)?)? ?2 0
artistic-1.0 | artistic | artistic license(?: v(?:ersion)?)? ?1 0
bsl-1.0 | boost | boost software license(?: v(?:ersion)?)?(?: ?1 0)?
busl-1.1 | business | business source license(?: v(?:ersion)?)?(?: ?1 1)?
bsd-4-clause | clause | (?:bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[cs]e)?
bsd-3-clause | clause | (?:bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[cs]e)?
bsd-2-clause | clause | (?:bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:new|modified|revised) bsd licen[cs]e
bsd-2-clause | bsd | (?:simplified|freebsd) (?:bsd )?licen[cs]e
bsd-4-clause | bsd | (?:original|old) bsd licen[cs]e
odbl-1.0 | database | open (?:data commons open )?database license(?: odbl)?(?: v(?:ersion)?)?(?: ?1 0)?
odc-by-1.0 | commons | open data commons attribution license(?: v(?:ersion)?)?(?: ?1 0)?
pddl-1.0 | domain | (?:open data commons )?public domain dedication and license(?: v(?:ersion)?)?(?: ?1 0)?
ogl-uk-3.0 | government | open government licen[cs]e(?: v(?:ersion)?)? ?3(?: 0)?
ogl-uk-2.0 | government | open government licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?
cecill-2.1 | cecill | cecill(?: free software)?(?: license)?(?: agreement)?(?: v(?:ersion)?)? ?2 1
zpl-2.1 | zope | zope public license(?: v(?:ersion)?)? ?2 1
upl-1.0 | universal | universal permissive license(?: v(?:ersion)?)?(?: ?1 0)?
sspl-1.0 | side | server side public license(?: v(?:ersion)?)?(?: ?1)?
elastic-2.0 | elastic | elastic license(?: v(?:ersion)?)? ?2(?: 0)?
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland namensnennung(?: version)? 2 0
etalab-2.0 | ouverte | licence ouverte(?: open licence)?(?: version)? 2 0
"""

#: Names without a version.
NAMES = r"""
mit | licen[cs]e/licen[cs]ed | (?:the )?mit(?: x11)? licen[cs]ed?
mit | expat | expat licen[cs]e
mit | licensed/released/distributed | (?:licensed|released|distributed) under(?: the)? mit
isc | isc | isc licen[cs]e
x11 | x11 | x11 licen[cs]e
bsd | bsd | bsd(?: style)? licen[cs]ed?
bsd | bsd | (?:licensed|released|distributed) under(?: the)? bsd
apache | apache | apache(?: software)? licen[cs]ed?
agpl | affero | (?:gnu )?affero general public licen[cs]e
agpl | agpl | agpl
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl | library | (?:gnu )?library general public licen[cs]e
lgpl | lgpl | lgpl
gpl | gnu | gnu general public licen[cs]e
gpl | gpl | (?:gnu )?gpl(?: licen[cs]ed?)?
gpl | copyleft | copyleft licen[cs]ed?
gfdl | documentation | gnu free documentation licen[cs]e
gfdl | gfdl | gfdl
mpl | mozilla | mozilla public licen[cs]e
epl | eclipse | eclipse public licen[cs]e
cddl | cddl | cddl
cddl | distribution | common development and distribution license
eupl | european | european union public licen[cs]e
artistic | artistic | artistic licen[cs]e
ofl | font | (?:sil )?open font licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
python | python | python software foundation licen[cs]e
php | php | php licen[cs]e
perl | perl | same terms as perl itself
openssl | openssl | openssl licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
ruby | ruby | ruby licen[cs]e
vim | vim | vim licen[cs]e
beerware | beer | (?:the )?beer ?ware licen[cs]e
beerware | beerware | beerware
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
cecill | cecill | cecill
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
apsl | apple | apple public source licen[cs]e
ipl | ibm | ibm public licen[cs]e
ogl-uk | government | open government licen[cs]e
crown-copyright | crown | (?:c )?crown copyright
dl-de | datenlizenz | datenlizenz deutschland
etalab | ouverte | licence ouverte
odbl | odbl | odbl
cc-by-nc-sa | nc | cc by nc sa
cc-by-nc-nd | nc | cc by nc nd
cc-by-nc | nc | cc by nc
cc-by-sa | by | cc by sa
cc-by-nd | by | cc by nd
cc-by-nc-sa | commercial/noncommercial | creative commons attribution non ?commercial share ?alike
cc-by-nc-nd | commercial/noncommercial | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc | commercial/noncommercial | creative commons attribution non ?commercial
cc-by-sa | attribution | creative commons attribution share ?alike
cc-by-nd | attribution | creative commons attribution no ?deriv(?:ative)?s
cc-by | attribution | creative commons attribution
creative-commons | creative | creative commons(?: licen[cs]ed?)?
public-domain | domain | (?:released|dedicated|placed|put|is|are) (?:in|into|to) the public domain
public-domain | gemeinfrei | gemeinfrei
public-domain | domaine | (?:dans le )?domaine public
public-domain | dominio | (?:de )?dominio p[úu]blico
"""

#: Statements about rights that name no licence.
STATEMENTS = r"""
all-rights-reserved | vorbehalten | alle rechte vorbehalten
all-rights-reserved | réservés/reserves | tous droits (?:réservés|reserves)
all-rights-reserved | reservados | (?:todos los|todos os) (?:derechos|direitos) reservados
all-rights-reserved | riservati | tutti i diritti riservati
some-rights-reserved | reserved | some rights reserved
non-commercial | commercial/noncommercial | (?:for|free for) (?:personal and )?non ?commercial (?:use|purposes)(?: only)?
non-commercial | commercial | not for commercial (?:use|purposes)
research-only | research | for (?:academic |scientific )?research (?:use|purposes) only
evaluation-only | evaluation | for evaluation (?:use|purposes) only
internal-only | internal | for internal use only
with-permission | permission | (?:used|reprinted|reproduced) (?:with|by) (?:kind )?permission(?: of| from)?
no-reuse | consent | without (?:the )?(?:express |prior )*written (?:consent|permission) of
copyright | copyright | copyright(?: c)? (?:19|20)\d\d(?: (?:19|20)\d\d)?(?: by)?
copyright | copyrighted | (?:is|are) copyrighted(?: by)?
end-user-agreement | user | end user licen[cs]e agreement
end-user-agreement | eula | eula
"""

#: Each level and how sure its matches are.
LEVELS = ((NOTICES, 1.0), (VERSIONS, 0.9), (NAMES, 0.7), (STATEMENTS, 0.4))

#: Phrases that count wherever their words stand, whatever else matches there.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How sure a label is that only such a phrase gives.
PHRASE_SCORE = 0.5
