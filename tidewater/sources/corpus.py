"""The page corpus: one ``<doc id="..." url="..." title="...">text</doc>`` element per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def parse_doc_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse document lines and mark malformed ones.

    A line is a document when it contains both ``id`` and ``url=``. The id lies between
    the first ``id="`` and the next ``" url=``; the text is everything after the first
    ``">`` less its last six characters (the closing tag); the url lies between
    ``url="`` and the next quote. Adds ``doc_id``, ``url``, ``text`` and ``is_doc``.
    """
    line = f"`{line_col}`"
    df = lines.withColumns(
        {
            "_id_s": F.expr(f"""if(instr({line}, 'id="') > 0, instr({line}, 'id="') + 4, 0)"""),
            "_url_s": F.expr(f"""if(instr({line}, 'url="') > 0, instr({line}, 'url="') + 5, 0)"""),
            "_txt_s": F.expr(f"""if(instr({line}, '">') > 0, instr({line}, '">') + 2, 0)"""),
        }
    )
    df = df.withColumns(
        {
            "_id_e": F.expr(f"""if(_id_s > 0, locate('" url=', {line}, _id_s), 0)"""),
            "_url_e": F.expr(f"""if(_url_s > 0, locate('"', {line}, _url_s), 0)"""),
            "_body": F.expr(f"if(_txt_s > 0, substr({line}, _txt_s), NULL)"),
        }
    )
    is_doc = (
        F.col(line_col).contains("id") & F.col(line_col).contains("url=")
        & (F.col("_id_e") > 0) & (F.col("_txt_s") > 0)
    )
    df = df.withColumn("is_doc", is_doc).withColumns(
        {
            "doc_id": F.expr(f"if(is_doc, substr({line}, _id_s, _id_e - _id_s), NULL)"),
            "url": F.expr(f"if(is_doc AND _url_e > 0, substr({line}, _url_s, _url_e - _url_s), NULL)"),
            "text": F.expr("if(is_doc, substr(_body, 1, greatest(length(_body) - 6, 0)), NULL)"),
        }
    )
    return df.drop("_id_s", "_url_s", "_txt_s", "_id_e", "_url_e", "_body")


def corpus_documents(corpus_lines: DataFrame) -> DataFrame:
    """Distinct document lines parsed into ``line_id, corpus, doc_id, url, text``.

    Verbatim repeated lines count once and keep their smallest ``line_id``. Malformed
    lines are dropped. Lines are compared by their SHA-256, so only digests are grouped.
    The ids of the few repeats are stored first: Spark then knows how small they are and
    sends them to the text, instead of shuffling the text to meet them.
    """
    lines = corpus_lines.select("line_id", "corpus", "line")
    digests = lines.select("line_id", F.sha2("line", 256).alias("digest"))
    twice = digests.groupBy("digest").agg(F.min("line_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = digests.join(twice, "digest").where("line_id > first").select("line_id")
    parsed = parse_doc_lines(lines.join(materialize(repeats, "repeated-lines"), "line_id", "left_anti"))
    return parsed.where("is_doc").select("line_id", "corpus", "doc_id", "url", "text")


def malformed_line_count(corpus_lines: DataFrame) -> DataFrame:
    """One row with the number of raw lines that are not documents."""
    return parse_doc_lines(corpus_lines.select("line")).agg(F.count_if(~F.col("is_doc")).alias("n_malformed"))
