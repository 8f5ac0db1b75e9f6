"""Licence notices in texts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.passage_search import find_passages
from agrolens.sources.tables import read_table

# Usual notices per licence (SPDX identifiers where there is one), as they stand in published texts and source files.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    "All rights reserved": ("All rights reserved.",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "has waived all copyright and related or neighboring rights to",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}


def license_notices(text: Column, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, share: float = 0.8) -> Column:
    """Array of (license, share, first_word) for the licences with a notice in ``text``, by name.

    Letter case and punctuation do not matter.  Of several notices of a licence the best counts, then the
    first.  Null and empty texts have none.
    """
    notices = [(f"{name}\t{number}", notice) for name, texts in templates.items() for number, notice in enumerate(texts)]
    found = F.transform(find_passages(text, notices, share=share, punctuation=False, notices=True), lambda m: F.struct(
        F.substring_index(m.passage, "\t", 1).alias("license"), (-m.share).alias("rank"), m.first_word.alias("first_word")))
    best = F.aggregate(F.array_sort(found), F.array().cast("array<struct<license:string,rank:double,first_word:bigint>>"),
                       lambda kept, m: F.when(F.exists(kept, lambda k: k.license == m.license), kept).otherwise(F.concat(kept, F.array(m))))
    return F.transform(best, lambda m: F.struct(m.license.alias("license"), (-m["rank"]).alias("share"), m.first_word.alias("first_word")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document and licence notice found in it."""
    docs = read_table(spark, source_dir, "documents")
    return docs.select("doc_id", F.inline(license_notices(F.col("text"))))
