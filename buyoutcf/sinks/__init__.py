"""Writers for job results: dated exports, partitioned exports and panel merges."""
