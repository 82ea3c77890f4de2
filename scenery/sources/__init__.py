"""Sources and sinks: stored tables, image files, catalogs and result stores."""
