"""Sources: declared-schema table loaders (batch and stream), text files,
ordered collections, the counter sequence and side inputs."""
