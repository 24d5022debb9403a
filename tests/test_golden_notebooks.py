"""Hand-written notebooks with hand-worked answers, under both counting rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nblens.operators import notebooks as nb

# Made-up notebooks for the test: one per tricky shape (file name, content).
GOLDEN = [
    ("nb_1.ipynb", '{"cells":[{"cell_type":"code","source":["import numpy as np\\n","import pandas as pd\\n","# load\\n",'
                   '"def f(x):\\n","    return x"]},{"cell_type":"markdown","source":["# Title\\n","import fake"]},'
                   '{"cell_type":"code","source":["class A(object):\\n","    def g(self):\\n","        import numpy.linalg"]}]}'),
    ("nb_2.ipynb", '{"cells":[{"cell_type":"code","source":"import os, numpy as np  # io\\nfrom sklearn.svm import SVC\\n'
                   '\\ndefault = 1\\nclassifier = SVC()\\n"}]}'),
    ("nb_3.ipynb", '{"cells":[{"cell_type":"code","input":["import numpy\\n","def h():\\n","    \\"\\"\\"Doc.\\"\\"\\"\\n",'
                   '"    return 1"]},{"cell_type":"code","input":"from . import x\\nasync def k():\\n    pass"}]}'),
    ("nb_4.ipynb", '{"cells":[{"cell_type":"code","source":["\'\'\'\\n","# a\\n","# b\\n","# c\\n","# d\\n","\'\'\'"]},'
                   '{"cell_type":"code","source":["import pandas"]}]}'),
    ("nb_5.ipynb", '{"cells": ['),
    ("nb_6.ipynb", '{"nbformat":3,"worksheets":[{"cells":[{"cell_type":"code","input":["import scipy"]}]}]}'),
    ("nb_7.ipynb", '{"cells":[{"cell_type":"code","source":["import numpy\\n","class B:\\n","    pass\\n","class C(B):\\n",'
                   '"\\tpass"]}]}'),
    ("nb_8.ipynb", '{"cells":[7,{"source":["import a"]},{"cell_type":"code","source":[]},{"cell_type":"code","source":null,'
                   '"input":["import b"]},{"cell_type":"code","source":"[\\"import c\\",\\"x\\"]"},{"cell_type":"code","source":""}]}'),
    ("nb_10.ipynb", "[1,2]"),
    ("nb_11.ipynb", '{"cells":[{"cell_type":"code","source":["import numpy; import re"]}]}'),
    ("nb_77.ipynb", '{"cells":[{"cell_type":"code","source":["import numpy\\n","\\t# tab-indented"]}]}'),
    ("nb_12.ipynb", ""),
    ("nb_13.ipynb", '{"cells":[{"cell_type":"code","source":["import os"]}]} trailing text'),
    ("nb_14.ipynb", '{"cells":[{"cell_type":"code","source":["import os\\n"],"metadata":{"k":1,"k":2}}],"v":NaN}'),
]

# nb_id -> (default metrics, compat metrics, libraries)
EXPECTED = {
    1: ((2, 1, 1, 7), (2, 1, 1, 9), ["numpy", "pandas"]),
    2: ((0, 0, 0, 5), (1, 1, 0, 6), ["numpy", "os", "sklearn"]),
    3: ((2, 0, 1, 6), (1, 0, 2, 7), ["numpy"]),
    4: ((0, 0, 6, 1), (0, 0, 10, -1), ["pandas"]),
    5: ((0, 0, 0, 0), (0, 0, 0, 0), []),
    6: ((0, 0, 0, 0), (0, 0, 0, 0), []),
    7: ((0, 2, 0, 5), (0, 2, 0, 6), ["numpy"]),
    8: ((0, 0, 0, 1), (0, 0, 0, 5), []),
    10: ((0, 0, 0, 0), (0, 0, 0, 0), []),
    11: ((0, 0, 0, 1), (0, 0, 0, 2), ["numpy", "re"]),
    77: ((0, 0, 1, 1), (0, 0, 1, 2), ["numpy"]),
    12: ((0, 0, 0, 0), (0, 0, 0, 0), []),
    13: ((0, 0, 0, 0), (0, 0, 0, 0), []),
    14: ((0, 0, 0, 1), (0, 0, 0, 2), ["os"]),
}


@pytest.fixture(scope="module")
def files(spark):
    from nblens.functions.paths import notebook_id
    df = spark.createDataFrame(GOLDEN, "path string, content string")
    return df.select(notebook_id(F.col("path")).alias("nb_id"), "content")


@pytest.mark.parametrize("rules,slot", [("default", 0), ("compat", 1)])
def test_metrics(files, rules, slot):
    got = {r["nb_id"]: (r["func_count"], r["class_count"], r["comment_count"], r["lines_of_code"])
           for r in nb.notebook_metrics(files, rules).collect()}
    assert got == {k: v[slot] for k, v in EXPECTED.items()}


def test_libraries(files):
    got = {r["nb_id"]: list(r["libraries"]) for r in nb.notebook_libraries(files).collect()}
    assert got == {k: v[2] for k, v in EXPECTED.items()}


def test_cells_keep_positions_and_shapes(files):
    cells = {(r["nb_id"], r["cell_pos"]): (r["cell_type"], list(r["lines"]))
             for r in nb.notebook_cells(files).where("nb_id = 8").collect()}
    # Element 0 is not an object; element 1 has no cell_type; null source hides input.
    assert cells == {
        (8, 1): (None, ["import a"]),
        (8, 2): ("code", []),
        (8, 3): ("code", []),
        (8, 4): ("code", ['["import c","x"]']),
        (8, 5): ("code", []),
    }


def test_head_tokens(spark):
    from nblens.functions.paths import notebook_id
    rows = [
        ("nb_1.ipynb", '{"cells":[{"cell_type":"code","source":["import numpy as np\\n","import os"]}]}',
         ["import", "numpy", ""]),
        ("nb_2.ipynb", '{"cells":[{"cell_type":"code","source":["import pandas as pd"]}]}', ["import", "pand"]),
        ("nb_3.ipynb", '{"cells":[{"cell_type":"code","input":["import os # x"]}]}', ["import", "os", ""]),
        ("nb_4.ipynb", '{"cells":[{"cell_type":"code","source":["import os\\n"]}]}', ["import", "os\n"]),
        ("nb_5.ipynb", '{"cells":[{"cell_type":"code","source":"import os  # x"}]}', ["import os", "# x"]),
        ("nb_6.ipynb", '{"cells":[{"cell_type":"code","input":"import os"}]}', ["import", "os"]),
        ("nb_7.ipynb", '{"cells":[{"cell_type":"code","source":[]}]}', []),
    ]
    df = spark.createDataFrame([(p, c) for p, c, _ in rows], "path string, content string")
    files = df.select(notebook_id(F.col("path")).alias("nb_id"), "content")
    got = {r["nb_id"]: list(r["tokens"]) for r in nb.cell_head_token_rows(files).collect()}
    assert got == {i + 1: t for i, (_, _, t) in enumerate(rows)}


def test_repeating_an_import_changes_nothing(spark):
    from nblens.functions.paths import notebook_id
    once = '{"cells":[{"cell_type":"code","source":["import numpy\\n","x = 1"]}]}'
    twice = '{"cells":[{"cell_type":"code","source":"import numpy\\nimport numpy\\nx = 1"}]}'
    df = spark.createDataFrame([("nb_1.ipynb", once), ("nb_2.ipynb", twice)], "path string, content string")
    files = df.select(notebook_id(F.col("path")).alias("nb_id"), "content")
    libs = {r["nb_id"]: list(r["libraries"]) for r in nb.notebook_libraries(files).collect()}
    assert libs[1] == libs[2] == ["numpy"]


def test_comment_flags_on_long_cells(spark):
    import json
    import random

    import bruteforce as bf
    from nblens.functions.paths import notebook_id
    rng = random.Random(7)
    # Made-up cells of many lengths around the block size, mixing quotes, comments and code.
    choices = ['x = 1', '"""', "'''", '# c', '  """doc"""', 'a = """b', "s = '''", '', '\t# t', '""" """ """']
    docs = []
    for n in (0, 1, 2, 63, 64, 65, 127, 128, 129, 3000):
        lines = [rng.choice(choices) + "\n" for _ in range(n)]
        docs.append((f"nb_{n}.ipynb", json.dumps({"cells": [{"cell_type": "code", "source": lines},
                                                             {"cell_type": "code", "source": "".join(lines)}]})))
    df = spark.createDataFrame(docs, "path string, content string")
    files = df.select(notebook_id(F.col("path")).alias("nb_id"), "content")
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in nb.comment_lines(files).collect()}
    want = {(bf.nb_id(p), pos, i): flags for p, c in docs for pos, lines in bf.code_cells(c)
            for i, flags in enumerate(bf.comment_flags(lines))}
    assert got == want
