"""Predicates for security-relevant audit events. Action names are matched exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemark.functions.measures import FIRST_ERROR_STATUS

# The platform's audit action names, grouped by category.
LOGIN_ACTIONS = ("login", "tokenLogin", "aadTokenLogin")
PERMISSION_ACTIONS = (
    "updatePermissions",
    "changePermissions",
    "grantPermission",
    "revokePermission",
    "updateSharePermissions",
)
TOKEN_ACTIONS = ("createToken", "generateToken", "create")
DELETION_ACTIONS = (
    "deleteCluster",
    "deletePipeline",
    "deleteEndpoint",
    "deleteWarehouse",
    "dropTable",
    "dropSchema",
    "dropCatalog",
)
SECRET_ACTIONS = ("putSecret", "deleteSecret")


def is_any_action() -> Column:
    """Match every event."""
    return F.lit(True)


def is_login() -> Column:
    """Match login attempts, regardless of outcome."""
    return F.col("action_name").isin(*LOGIN_ACTIONS)


def is_failed_login() -> Column:
    """Match login attempts with an error status."""
    return is_login() & (F.col("status_code") >= FIRST_ERROR_STATUS)


def is_permission_change() -> Column:
    """Match attempts to change permissions."""
    return F.col("action_name").isin(*PERMISSION_ACTIONS)


def is_token_creation() -> Column:
    """Match attempts to create an access token."""
    return (F.col("service_name") == "tokens") & F.col("action_name").isin(
        *TOKEN_ACTIONS
    )


def is_deletion() -> Column:
    """Match attempts to delete compute resources or data."""
    return F.col("action_name").isin(*DELETION_ACTIONS)


def is_secret_change() -> Column:
    """Match attempts to write or delete a secret."""
    return (F.col("service_name") == "secrets") & F.col("action_name").isin(
        *SECRET_ACTIONS
    )
