"""Default templates for the license scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOTICE_SIMILARITY = 0.8

# The names of the three most common licenses, mapped to their labels. Names require an exact match.
COMMON_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Names of other licenses and terms of use.
OTHER_NAMES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc0 1.0": "cc0",
    "cc by 4.0": "cc-by",
    "cc by-sa": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "creative commons attribution 4.0": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}

# The grant clause or standard file header of each license.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
}


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in license names and notices as ``(template, label, text, min_similarity)``."""
    names = [
        (name, label, name, 1.0) for name, label in (COMMON_NAMES | OTHER_NAMES).items()
    ]
    notices = [
        (f"{label} notice", label, text, NOTICE_SIMILARITY)
        for label, text in NOTICES.items()
    ]
    rows = F.array(*(F.struct(*map(F.lit, row)) for row in names + notices))
    return spark.tvf.inline(rows).toDF("template", "label", "text", "min_similarity")
