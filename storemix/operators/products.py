"""Product hierarchy: articles flattened with their four hierarchy labels.

Labels are matched on the article's ``cod_*`` codes while the output carries
its ``num_*`` numbers.  The label table is a small dimension (one row per
hierarchy node label); Spark broadcasts it when its measured size is under
the broadcast threshold and falls back to a shuffled join otherwise.
Repeated label rows are removed once, by the final ``distinct`` over whole
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemix.functions import capitalize_words

HIERARCHY_COLUMNS = ("num_art", "lib_art", "num_ray", "lib_ray", "num_sray", "lib_sray",
                     "num_typ", "lib_typ", "num_styp", "lib_styp", "num_typart")


def _level(labels: DataFrame, niv: int, keys: list[tuple[str, str]], label: str) -> DataFrame:
    cols = [F.col(src).alias(dst) for src, dst in keys] + [F.col("lib").alias(label)]
    return labels.where(F.col("niv") == niv).select(*cols)


def product_hierarchy(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per article and distinct combination of its labels.

    Level 1 matches ``cod_ray``; level 2 adds ``cod_sray``; level 3 adds
    ``cod_typ``; level 4 adds ``cod_styp``.  A missing label is null and
    keeps the article; a node with two labels gives two rows.  Labels are not
    trimmed or recased.
    """
    a = articles.select("num_art", "lib_art", "num_ray", "num_sray", "num_typ", "num_styp",
                        "cod_ray", "cod_sray", "cod_typ", "cod_styp", "num_typart")
    l1 = _level(labels, 1, [("numray", "cod_ray")], "lib_ray")
    l2 = _level(labels, 2, [("numray", "cod_ray"), ("codsray", "cod_sray")], "lib_sray")
    l3 = _level(labels, 3, [("numray", "cod_ray"), ("codsray", "cod_sray"),
                            ("codtyp", "cod_typ")], "lib_typ")
    l4 = _level(labels, 4, [("numray", "cod_ray"), ("codsray", "cod_sray"),
                            ("codtyp", "cod_typ"), ("codstyp", "cod_styp")], "lib_styp")
    joined = (a.join(l1, ["cod_ray"], "left")
               .join(l2, ["cod_ray", "cod_sray"], "left")
               .join(l3, ["cod_ray", "cod_sray", "cod_typ"], "left")
               .join(l4, ["cod_ray", "cod_sray", "cod_typ", "cod_styp"], "left"))
    return joined.select(*HIERARCHY_COLUMNS).distinct()


def product_display_labels(hierarchy: DataFrame) -> DataFrame:
    """Coded display labels used by the basket reports.

    ``2 - Name`` for a department, ``2-30 - Name`` for a sub-department and
    ``2-30 - 10 - Name`` for a type, with each word of the name capitalised.
    A null part makes the label null.  Article and sub-type labels stay raw.
    """
    ray = F.col("num_ray").cast("string")
    sray = F.col("num_sray").cast("string")
    typ = F.col("num_typ").cast("string")
    return hierarchy.select(
        F.col("num_art").alias("product_id"),
        F.col("lib_art").alias("product_label"),
        F.col("num_ray").alias("product_department_number"),
        F.concat(ray, F.lit(" - "), capitalize_words("lib_ray")).alias("product_department_label"),
        F.col("num_sray").alias("product_sub_department_number"),
        F.concat(ray, F.lit("-"), sray, F.lit(" - "), capitalize_words("lib_sray"))
         .alias("product_sub_department_label"),
        F.col("num_typ").alias("product_type_number"),
        F.concat(ray, F.lit("-"), sray, F.lit(" - "), typ, F.lit(" - "),
                 capitalize_words("lib_typ")).alias("product_type_label"),
        F.col("num_styp").alias("product_sub_type_number"),
        F.col("lib_styp").alias("product_sub_type_label"),
        F.col("num_typart"),
    )
