"""Writers: appends, versioned full refreshes, CSV exports, text reports and clustered layouts."""
from martflow.sinks.versioned import VersionedTable

__all__ = ["VersionedTable"]
