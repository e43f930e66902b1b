"""Exceptions for failures that require operator intervention."""


class LakeError(Exception):
    """Base class for all tenantlake errors."""


class ParameterError(LakeError, ValueError):
    """A job received an invalid parameter value."""


class SettingError(LakeError):
    """A setting is missing or has multiple values."""


class MappingError(LakeError):
    """Mapping rows are unsafe or don't define a valid load."""


class RegistryError(LakeError):
    """A tenant list is empty or contains null or duplicate IDs."""


class MissingDataError(LakeError):
    """A file, table or alias target doesn't exist."""


class SchemaError(LakeError):
    """Rows are incompatible with the target table or partition."""


class ConcurrentWriteError(LakeError):
    """Another writer committed first; none of this write's changes are visible."""


class TenantsFailedError(LakeError):
    """A multi-tenant run did not complete for all tenants."""
