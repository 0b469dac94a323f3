"""DataFrame -> DataFrame operators; none collects fact rows to the driver."""
