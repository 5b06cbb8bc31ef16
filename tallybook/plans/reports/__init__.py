"""Balance reports by mode and by range, including reruns and restarts."""
