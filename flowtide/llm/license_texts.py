"""Wording of common licences and of the notices that name them, as templates.

``<<beginOptional>>`` to ``<<endOptional>>`` may be left out. ``<<var;match="a|b c">>``
stands for one of the listed wordings, and ``<<var;match=".{m,n}">>`` for m to n words of
any kind. Case, punctuation and spaces do not count.
"""

# Names by which texts refer to a licence.
NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

_COPYRIGHT = """<<beginOptional>>Copyright <<beginOptional>>(c)<<endOptional>> <<var;match=".{0,15}">>
<<beginOptional>>All rights reserved.<<endOptional>><<endOptional>>"""

_AS_IS = """THIS SOFTWARE IS PROVIDED BY <<var;match=".{1,15}">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <<var;match=".{1,15}">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>>
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

# Texts and notices by the label they earn; several templates may share one.
TEMPLATES = [
    ("mit", f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next
paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;match=".{{1,15}}">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("isc", f"""{_COPYRIGHT} Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;match=".{{1,15}}">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""),
    ("bsd-2-clause", f"{_COPYRIGHT} {_BSD} {_AS_IS}"),
    ("bsd-3-clause", f"""{_COPYRIGHT} {_BSD} <<beginOptional>>3.<<endOptional>> Neither the name of
<<var;match=".{{1,15}}">> nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission. {_AS_IS}"""),
    ("apache-2.0", """Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
<<var;match="http www apache org licenses LICENSE 2 0|https www apache org licenses LICENSE 2 0">> Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.<<endOptional>>"""),
    ("gpl-2.0", """GNU General Public License<<beginOptional>> as published by the Free Software
Foundation<<endOptional>>; <<beginOptional>>either<<endOptional>> version 2 <<beginOptional>>of the
License<<endOptional>><<beginOptional>>, or (at your option) any later version<<endOptional>>"""),
    ("gpl-3.0", """GNU General Public License<<beginOptional>> as published by the Free Software
Foundation<<endOptional>>, <<beginOptional>>either<<endOptional>> version 3 <<beginOptional>>of the
License<<endOptional>><<beginOptional>>, or (at your option) any later version<<endOptional>>"""),
    ("cc-by-nc", """<<var;match="CC BY|Creative Commons Attribution">> <<var;match="NC|NonCommercial|Non Commercial">>
<<beginOptional>><<var;match="SA|ND|ShareAlike|NoDerivatives">><<endOptional>>
<<beginOptional>><<var;match="1.0|2.0|2.5|3.0|4.0">><<endOptional>>"""),
    ("cc-by-sa", """<<var;match="CC BY|Creative Commons Attribution">> <<var;match="SA|ShareAlike|Share Alike">>
<<beginOptional>><<var;match="1.0|2.0|2.5|3.0|4.0">><<endOptional>>"""),
    ("cc0", """<<var;match="CC0|Creative Commons Zero">> <<beginOptional>>1.0<<endOptional>>
<<beginOptional>>Universal<<endOptional>>"""),
    ("public-domain", """<<var;match="released into|dedicated to|placed in">> the public domain"""),
    ("all-rights-reserved", "All rights reserved"),
]
