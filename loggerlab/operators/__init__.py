"""DataFrame -> DataFrame operators over readings and the station inventory."""
