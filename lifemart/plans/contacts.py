"""Client and agent details kept by smaller systems: services, campaigns, the former portal, questionnaires, training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date, day_after
from lifemart.functions.numbers import exact_sum
from lifemart.functions.rules import flag
from lifemart.functions.text import fold_code, trim_space


def entries_of(entries: DataFrame, kind: str, as_of) -> DataFrame:
    """The entries of one kind up to the end of the ``as_of`` day, each once."""
    known = entries.where((F.col("kind") == kind) & (F.col("entered_at") < day_after(as_of).cast("timestamp_ntz")))
    return known.dropDuplicates(["entry_id"])


def labels_of(labels: DataFrame, field: str, code: str, label: str) -> DataFrame:
    """What the codes of one field stand for, as columns named ``code`` and ``label``."""
    return labels.where(F.col("field") == field).groupBy(F.col("code").alias(code)).agg(F.min("label").alias(label))


def customer_services(holders: DataFrame, labels: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """Per client: e-mail, occupation label, latest service registration and whether text messages are on."""
    day = F.to_date("entered_at")
    known = entries.where(F.col("kind").isin("service", "sms") & (day <= as_date(as_of)))
    # Repeated entries change neither a maximum nor a flag.
    known = known.groupBy(F.col("party_id").alias("client_id")).agg(
        F.max(F.when(F.col("kind") == "service", F.struct(day.alias("day"), "code"))).alias("service"),
        F.max((F.col("kind") == "sms") & (F.col("code") == "C")).alias("sms"),
    )
    methods = labels.where(F.col("field") == "service_method").groupBy(F.substring("code", 2, 1).alias("service_method_code"))
    methods = methods.agg(F.min(F.struct("code", "label"))["label"].alias("service_method_label"))
    clients = holders.select("client_id", "email", "occupation_code").join(known, "client_id", "left")
    clients = clients.withColumn("service_method_code", F.col("service.code"))
    clients = clients.join(labels_of(labels, "occupation", "occupation_code", "occupation_label"), "occupation_code", "left")
    return clients.join(methods, "service_method_code", "left").select(
        "client_id",
        "email",
        "occupation_label",
        "service_method_code",
        "service_method_label",
        F.col("service.day").alias("service_registered_on"),
        F.when(F.col("sms"), "Y").otherwise("N").alias("sms_enrolled"),
    )


def campaign_sales(entries: DataFrame, sales: DataFrame, as_of, name: str = config.SALES_CAMPAIGNS) -> DataFrame:
    """Per client and campaign with ``name`` in its name: the day it first addressed the client, and what it sold.

    ``sales`` has a row (owner_id, policy_id, effective_on, ape, nbv) per coverage. Each
    counts once, for the client's latest such campaign on or before its day, whatever
    other campaigns were under way; sales before the first campaign do not count.
    """
    code = fold_code(F.col("code"))
    campaigns = entries_of(entries, "campaign", as_of).where(code.contains(name))
    campaigns = campaigns.select(F.col("party_id").alias("client_id"), F.to_date("entered_at").alias("day"), code.alias("campaign"))
    # One row per client meets the sales, so an owner of very many policies is no burden.
    passed = campaigns.groupBy("client_id").agg(F.collect_set(F.struct("day", "campaign")).alias("passed"))
    sold = sales.where(F.col("effective_on") <= as_date(as_of)).join(passed, F.col("owner_id") == F.col("client_id"))
    last = F.array_max(F.filter("passed", lambda campaign: campaign["day"] <= F.col("effective_on")))
    sold = sold.groupBy("client_id", last["campaign"].alias("campaign")).agg(
        F.count_distinct("policy_id").alias("policies"), exact_sum("ape").alias("ape"), exact_sum("nbv").alias("nbv")
    )
    targeted = campaigns.groupBy("client_id", "campaign").agg(F.min("day").alias("targeted_on"))
    return targeted.join(sold, ["client_id", "campaign"], "left").fillna(0, ["policies", "ape", "nbv"])


def campaign_response(holders: DataFrame, entries: DataFrame, sales: DataFrame, as_of) -> DataFrame:
    """Per client: whether sales campaigns addressed them, how many did, and the policies, APE and NBV sold from these."""
    sold = campaign_sales(entries, sales, as_of).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.max(F.struct("targeted_on", "campaign"))["campaign"].alias("latest_campaign"),
        F.sum("policies").alias("campaign_policies"),
        exact_sum("ape").alias("campaign_ape"),
        exact_sum("nbv").alias("campaign_nbv"),
    )
    found = holders.select("client_id").join(sold, "client_id", "left").withColumn("targeted", flag(F.col("campaigns") > 0))
    found = found.fillna(0, ["campaigns", "campaign_policies", "campaign_ape", "campaign_nbv"])
    return found.select("client_id", "targeted", *sold.columns[1:])


def questionnaire_income(answers: DataFrame, labels: DataFrame) -> DataFrame:
    """Largest numeric income answer per client from new-business applications.

    The label of an income question is the question of the same application whose
    answer names the client. Answers that are no numbers are left out.
    """
    answers = answers.where(F.col("application_type") == "NB")
    pairs = labels_of(labels, "income_question", "question_code", "client_question")
    income = trim_space(F.col("answer")).try_cast("decimal(38,6)").try_cast("long")
    incomes = answers.join(pairs, "question_code").select("application_id", "client_question", income.alias("income"))
    clients = answers.select(
        "application_id",
        F.col("question_code").alias("client_question"),
        trim_space(F.col("answer")).try_cast("long").alias("client_id"),
    )
    matched = incomes.where(F.col("income").isNotNull()).join(clients, ["application_id", "client_question"])
    return matched.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.max("income").alias("questionnaire_income"))


def customer_income(questionnaire: DataFrame, holders: DataFrame) -> DataFrame:
    """Per client with either: income from questionnaires, the declared one unless it is zero, and the larger of both."""
    declared = holders.where(F.col("monthly_income") != 0).select("client_id", F.col("monthly_income").alias("declared_income"))
    both = questionnaire.join(declared, "client_id", "full")
    income = F.greatest(F.col("questionnaire_income").cast("decimal(20,2)"), "declared_income")
    return both.select("client_id", "questionnaire_income", "declared_income", income.alias("income"))


def legacy_portal_activity(entries: DataFrame, as_of) -> DataFrame:
    """Per client: the account in the former portal whose user has the highest id, and that user's last login.

    Accounts and users share an e-mail address. Very many accounts may give the same
    one (a branch's desk), so each address is reduced to its highest user before any
    account meets it. Accounts without a user leave the user empty.
    """
    email = F.lower(trim_space(F.col("value"))).alias("email")
    accounts = entries_of(entries, "legacy_account", as_of).select(F.col("party_id").alias("client_id"), F.col("entry_id").alias("account_id"), email)
    users = entries_of(entries, "legacy_user", as_of).groupBy(email).agg(F.max("party_id").alias("user_id"))
    logins = entries_of(entries, "legacy_login", as_of).groupBy(F.col("party_id").alias("user_id"))
    logins = logins.agg(F.max("entered_at").alias("last_login_at"))
    # The first of a client's accounts wins where several have the same user.
    best = F.max(F.struct("user_id", (-F.col("account_id")).alias("first"))).alias("best")
    best = accounts.join(users, "email", "left").groupBy("client_id").agg(best)
    best = best.select("client_id", (-F.col("best.first")).alias("account_id"), F.col("best.user_id").alias("user_id"))
    return best.join(logins, "user_id", "left").select("client_id", "account_id", "user_id", "last_login_at")


def agent_training(entries: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """Per agent: graded exams, graded courses and their total, without basic training and school education.

    Items that no list of exams or courses has do not count.
    """
    graded = entries_of(entries, "training", as_of).where(F.col("value").isNotNull())
    excluded = [(F.col("field") == field) & F.col("label").isin(list(labels)) for field, labels in config.EXCLUDED_TRAINING.items()]
    items = labels.where(F.col("field").isin("exam", "course")).where(~(excluded[0] | excluded[1]))
    items = items.select("code", "field").distinct()
    return graded.join(items, "code").groupBy(F.col("party_id").alias("agent_id")).agg(
        F.count_if(F.col("field") == "exam").alias("exams"),
        F.count_if(F.col("field") == "course").alias("courses"),
        F.count(F.lit(1)).alias("training_total"),
    )
