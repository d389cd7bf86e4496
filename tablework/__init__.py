"""tablework: data-pipeline operators expressed as Spark DataFrame plans.

Every operator takes DataFrames and returns a DataFrame (or a dict of them),
so it composes with ``df.transform`` and leaves physical planning to Catalyst.
"""

__version__ = "0.1.0"
