"""Known licence texts and notices.

A licence is a list of passages, all of which must stand in a file. Parts that
differ between files, such as names, years and numbering, lie between passages.
Each passage has a key phrase that must stand in it word for word.
"""

_WARRANTY = (
    'the software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of'
    " merchantability, fitness for a particular purpose and noninfringement."
)
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    ' (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,'
    " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
    " subject to the following conditions:", "permission is hereby granted")
MIT_OPENING = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission is hereby granted")
MIT_NOTICE = ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", "permission notice shall be included")
MIT_WARRANTY = (_WARRANTY, "without warranty of any kind")
BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "redistribution and use in source and binary forms")
BSD_SOURCE = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.", "redistributions of source code")
BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution.", "redistributions in binary form")
BSD_ENDORSE = ("may be used to endorse or promote products derived from this software without specific prior written permission.", "endorse or promote products")
BSD_ADVERTISE = ("All advertising materials mentioning features or use of this software must display the following acknowledgement:", "all advertising materials")
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the"
    " above copyright notice and this permission notice appear in all copies.", "with or without fee is hereby granted")
ZLIB_GRANT = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute"
    " it freely, subject to the following restrictions:", "including commercial applications")
ZLIB_ORIGIN = ("The origin of this software must not be misrepresented; you must not claim that you wrote the original software.", "must not be misrepresented")
UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or"
    " distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "free and unencumbered software")
APACHE = ("Licensed under the Apache License, Version 2.0", "apache license version 2")
GPL, LGPL, AGPL = (("GNU General Public License", "gnu general public license"), ("GNU Lesser General Public License", "gnu lesser general public license"), ("GNU Affero General Public License", "gnu affero general public license"))


def _gnu(label: str, name: tuple[str, str], version: str, *dates: str) -> list:
    """A version of a GNU licence: named directly, in the usual notice, or by the head of its full text."""
    title = name[0].removeprefix("GNU ")
    forms = [f"{title} version {version}", f"{title} v{version}", *(f"{title} Version {version}, {date}" for date in dates)]
    later = (f"either version {version} of the License, or (at your option) any later version", f"either version {version} of the license")
    return [*((label, [name, (form, form)]) for form in forms), (label, [name, later])]


#: Label and passages. A licence that holds all passages of another one and more takes its place.
LICENSES = [
    ("mit", [("released under the MIT license", "mit license")]),
    ("mit", [MIT_OPENING]),
    ("mit", [MIT_GRANT, MIT_NOTICE, MIT_WARRANTY]),
    ("apache-2", [APACHE]),
    ("bsd", [BSD_GRANT]),
    ("bsd-2", [BSD_GRANT, BSD_SOURCE, BSD_BINARY]),
    ("bsd-3", [BSD_GRANT, BSD_SOURCE, BSD_BINARY, BSD_ENDORSE]),
    ("bsd-4", [BSD_GRANT, BSD_SOURCE, BSD_BINARY, BSD_ENDORSE, BSD_ADVERTISE]),
    ("isc", [ISC_GRANT]),
    ("zlib", [ZLIB_GRANT, ZLIB_ORIGIN]),
    ("gpl", [GPL]),
    *_gnu("gpl-2", GPL, "2", "June 1991"),
    *_gnu("gpl-3", GPL, "3", "29 June 2007"),
    ("lgpl", [LGPL]),
    *_gnu("lgpl-2.1", LGPL, "2.1", "February 1999"),
    *_gnu("lgpl-3", LGPL, "3", "29 June 2007"),
    ("agpl", [AGPL]),
    *_gnu("agpl-3", AGPL, "3", "19 November 2007"),
    ("mpl-2", [("subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla public license")]),
    ("cc-by-nc", [("licensed under CC BY-NC 4.0", "cc by nc")]),
    ("cc-by-sa", [("licensed under CC BY-SA 4.0", "cc by sa")]),
    ("cc0", [("dedicated to the public domain under CC0 1.0", "under cc0")]),
    ("unlicense", [UNLICENSE]),
    ("unlicense", [("This is free and unencumbered software released into the public domain", "free and unencumbered software")]),
    ("all-rights-reserved", [("all rights reserved", "all rights reserved")]),
]
