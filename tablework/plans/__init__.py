"""End-to-end jobs over the raw tables. Each job is ``fn(spark, data_dir) -> DataFrame``.

Jobs that must write tables write them under the session's shared checkpoint
folder (see :mod:`tablework.session`), one fresh folder per run.
"""
