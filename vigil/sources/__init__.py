"""Sources: declared schemas of the monitored and control tables and their loaders."""

from vigil.sources.tables import SCHEMAS, Tables

__all__ = ["SCHEMAS", "Tables"]
