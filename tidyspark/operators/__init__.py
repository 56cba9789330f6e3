"""Table operators (``DataFrame -> DataFrame``), chained with ``df.transform``."""
