"""DuckDB SQL for word tokenization."""

from tabcluster.queries.inputs_sql import lines

SPLIT_WORDS = f"""
SELECT text_id, unnest(string_split(line, ' ')) AS word FROM {lines("label_texts", "body", "text_id")}"""
