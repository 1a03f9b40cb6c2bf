"""What every other layer needs of the cluster: the session, file operations and the shared folder."""
