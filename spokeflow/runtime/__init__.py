"""What jobs need from the cluster: a session, size limits and a shared folder."""
