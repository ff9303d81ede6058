from parcelgrid.llm.licenses import file_licenses

MIT, APACHE = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."


def test_own_notices_and_inheritance(spark):
    # Invented files.
    rows = [
        ("LICENSE", MIT), ("a/b/COPYING.txt", f"some words\n{APACHE}\nmore"), ("a/x.py", "code"), ("a/b/c/d/y.py", "code"), ("a/b/z.py", f"# {MIT}\ncode"),
        ("a/b/empty", ""), ("a/b/none", None), (None, MIT), ("top", "a license to talk about many other things than the software itself"),
        ("a/b/LICENSE-2", "no notice"), ("a/x.py", "code"), ("bc/w.py", "Licensed under CC BY-NC 4.0."), ("long", "word " * 50_000 + "\n" + MIT),
    ]
    files = spark.createDataFrame([(p, t, "x", "y") for p, t in rows], "path string, text string, license string, folder string")
    found = sorted(((r.path or "", r.own_license, r.inherited_license, r.inherited_from, r.license) for r in file_licenses(files).collect()))
    top, deep = ("MIT", ""), ("Apache-2.0", "a/b")
    own = {"LICENSE": "MIT", "a/b/COPYING.txt": "Apache-2.0", "a/b/z.py": "MIT", "": "MIT", "bc/w.py": "CC-BY-NC-4.0", "long": "MIT"}
    expected = []
    for path, _ in rows:
        above = (None, None) if path is None else deep if path.startswith("a/b/") else top
        mine = own.get(path or "")
        expected.append((path or "", mine, *above, mine or above[0]))
    assert found == sorted(expected)


def test_empty_table(spark):
    assert file_licenses(spark.createDataFrame([], "path string, text string")).collect() == []


def test_standard_notices(spark):
    # Standard notices in invented files, wrapped, commented and run on as they occur.
    gpl = """the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.\n#\n# It is distributed in the hope that it will be useful."""
    gpl = "# Tool for maps.\n#\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of " + gpl
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    )
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:\n
1. Redistributions of source code must retain the above copyright notice.\n
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.\n"""
    third = """\n3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.\n"""
    cases = [
        ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", "MPL-2.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public", "MPL-2.0"),
        ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of it.', "Apache-2.0"),
        (f"Copyright (c) 2020 Someone\n\n{mit}\n\nMore.", "MIT"),
        ("These maps were drawn by hand over many years. Licensed under CC BY-NC 4.0. Enjoy them.", "CC-BY-NC-4.0"),
        (gpl.format("", 3), "GPL-3.0"), (gpl.format("", 2), "GPL-2.0"), (gpl.format("Lesser ", 3), "LGPL-3.0"), (gpl.format("Affero ", 3), "AGPL-3.0"),
        ("Licensed under the GNU General Public License, version 2.", "GPL-2.0"), ("Licensed under the GNU General Public License.", "GPL-3.0"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("Licensed under CC BY-SA 3.0", None),
        (bsd, "BSD-2-Clause"), (bsd + third, "BSD-3-Clause"),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone may copy it.", "GPL-3.0"),
        *[(f"# SPDX-License-Identifier: {tag}\nvalue = 1", name) for tag, name in (
            ("MIT", "MIT"), ("Apache-2.0", "Apache-2.0"), ("GPL-2.0-or-later", "GPL-2.0"), ("LGPL-3.0-only", "LGPL-3.0"), ("BSD-2-Clause", "BSD-2-Clause"),
            ("CC-BY-SA-4.0", "CC-BY-SA-4.0"), ("Unlicense", "Unlicense"), ("Zlib", None), ("GPL-1.0-only", None))],
        ("MIT License\n\nCopyright (c) 2020 Someone", "MIT"), ("The MIT License (MIT)", "MIT"), ("BSD 3-Clause License", "BSD-3-Clause"), ("Zlib License", None),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.", "Unlicense"),
        ("We talk about permission to redistribute free software and its general terms.", None),
    ]
    files = spark.createDataFrame([(f"{n}.txt", text) for n, (text, _) in enumerate(cases)], "path string, text string")
    found = {r.path: r.own_license for r in file_licenses(files).collect()}
    assert found == {f"{n}.txt": name for n, (_, name) in enumerate(cases)}
    # The same header in every file, so that its words are the most frequent ones.
    files = spark.createDataFrame([(f"{n}.py", f"{cases[5][0]}\nvalue_{n} = {n}") for n in range(30)], "path string, text string")
    assert {r.own_license for r in file_licenses(files).collect()} == {"GPL-3.0"}
