"""DataFrame -> DataFrame operators over bars, feed replies and the login store."""
