import datetime as dt


def normalise(rows, places=6):
    """Rows as sorted tuples, doubles rounded and arrays as tuples, for order-insensitive comparison."""

    def value(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return round(v, places)
        if isinstance(v, (list, tuple)):
            return tuple(value(x) for x in v)
        if isinstance(v, dict):
            return tuple(value(x) for x in v.values())
        return v

    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)
