"""DataFrame -> DataFrame transforms shared by the jobs."""
