"""The standard file headers of the GPL family, in comments of a program."""

from __future__ import annotations

from candela.llm import licenses

GPL_3 = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""
GPL_2 = GPL_3.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")
GPL_2_ONLY = """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.
 */
"""
LGPL_2_1 = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
"""
LGPL_2 = LGPL_2_1.replace("Lesser", "Library").replace("2.1", "2")
AGPL_3 = GPL_3.replace("GNU General", "GNU Affero General")


def test_gpl_family_headers(spark):
    texts = [GPL_3, GPL_2, GPL_2_ONLY, LGPL_2_1, LGPL_2, AGPL_3, "He wrote about the GNU General Public License for years"]
    plain = ["a plain text"] * 30
    frame = spark.createDataFrame(list(enumerate(["x = 1\n" + t for t in texts] + plain)), "doc_id long, text string")
    got = [r["labels"] for r in licenses.scan_licenses(frame).orderBy("doc_id").collect()]
    assert got == [["gpl"], ["gpl"], ["gpl"], ["lgpl"], ["lgpl"], ["agpl"], []] + [[]] * 30
