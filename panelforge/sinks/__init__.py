"""Writers: partitioned appends, table refresh, compaction, SQL files."""
